WITH deliveries AS (
    SELECT user_id, platform, event_id, conversion_time, greatest(coalesce(sent_at::DATE, DATE '2025-11-30'), DATE '2025-11-30') AS day,
           row_number() OVER (PARTITION BY user_id, platform ORDER BY conversion_time, event_id, sent_at NULLS FIRST) AS place
    FROM ad_conversion_log
    WHERE status = 'sent' AND event_type <> 'refund' AND user_id IS NOT NULL
), daily AS (
    SELECT user_id, platform, day, max(place) AS place FROM deliveries GROUP BY ALL
), merged AS (
    SELECT *, max(place) OVER (PARTITION BY user_id, platform ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM daily
)
SELECT m.day, m.user_id, m.platform, old.event_id AS old_event_id, new.event_id AS new_event_id, new.conversion_time AS new_conversion_time
FROM merged m
JOIN deliveries new USING (user_id, platform, place)
LEFT JOIN deliveries old ON old.user_id = m.user_id AND old.platform = m.platform AND old.place = m.before
WHERE m.day >= DATE '2025-12-01' AND (m.before IS NULL OR m.place > m.before) AND old.event_id IS DISTINCT FROM new.event_id
