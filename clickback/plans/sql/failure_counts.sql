-- Lifetime failed attempts per family, event and platform (monthly and yearly share a family).
SELECT CASE WHEN event_type IN ('monthly_subscription', 'yearly_subscription') THEN 'subscription'
            ELSE event_type END AS family,
       event_id, platform, COUNT(*) AS fail_count
FROM ad_conversion_log
WHERE status = 'failed'
GROUP BY ALL
