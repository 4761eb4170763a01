-- Failed attempts before the first successful delivery, histogram per platform; exact repeats once.
WITH d AS (SELECT DISTINCT * FROM ad_conversion_log),
firsts AS (SELECT event_id, platform, MIN(sent_at) AS first_sent FROM d WHERE status = 'sent' GROUP BY ALL),
per_pair AS (
    SELECT f.event_id, f.platform,
           COUNT(*) FILTER (WHERE d.status = 'failed' AND d.sent_at < f.first_sent) AS failed_before
    FROM firsts f JOIN d ON d.event_id = f.event_id AND d.platform = f.platform
    GROUP BY ALL
)
SELECT platform, failed_before, COUNT(*) AS pairs FROM per_pair GROUP BY ALL
