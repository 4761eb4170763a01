-- Current delivery state per event and platform; exact repeats once.
WITH d AS (SELECT DISTINCT * FROM ad_conversion_log),
ranked AS (
    SELECT event_id, platform, status, ROW_NUMBER() OVER (
               PARTITION BY event_id, platform
               ORDER BY sent_at DESC NULLS LAST,
                        CASE status WHEN 'sent' THEN 3 WHEN 'retracted' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END DESC,
                        status) AS rn
    FROM d
)
SELECT d.event_id, d.platform, MIN(r.status) AS last_status, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE d.status = 'failed') AS failures,
       COUNT(*) FILTER (WHERE d.status IN ('sent', 'retracted')) AS sent_rows,
       MIN(d.sent_at) AS first_sent_at, MAX(d.sent_at) AS last_sent_at
FROM d JOIN ranked r ON r.event_id = d.event_id AND r.platform = d.platform AND r.rn = 1
GROUP BY d.event_id, d.platform
