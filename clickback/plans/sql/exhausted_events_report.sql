-- Pairs with at least 3 failures in a family and no sent or retracted row on that platform.
WITH f AS (
    SELECT CASE WHEN event_type IN ('monthly_subscription', 'yearly_subscription') THEN 'subscription'
                ELSE event_type END AS family, *
    FROM ad_conversion_log WHERE status = 'failed'
),
g AS (SELECT family, event_id, platform, COUNT(*) AS fail_count, MAX(sent_at) AS last_failed_at
      FROM f GROUP BY ALL HAVING COUNT(*) >= 3)
SELECT g.family, g.event_id, g.platform, g.fail_count, g.last_failed_at,
       (SELECT MIN(f.error_message) FROM f WHERE f.family = g.family AND f.event_id = g.event_id
          AND f.platform = g.platform AND f.sent_at = g.last_failed_at) AS last_error
FROM g
WHERE NOT EXISTS (SELECT 1 FROM ad_conversion_log l WHERE l.event_id = g.event_id AND l.platform = g.platform
                  AND l.status IN ('sent', 'retracted'))
