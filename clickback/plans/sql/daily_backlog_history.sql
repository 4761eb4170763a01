-- Pending pairs per platform at 00:00 UTC of each day of December 2025, from facts loaded and ledger rows
-- written before that moment; 30-day lookback, 3 retries, dimensions as given.
WITH days AS (
    SELECT CAST(d AS DATE) AS day, timezone('UTC', CAST(d AS TIMESTAMP)) AS at
    FROM range(TIMESTAMP '2025-12-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) r(d)
),
events AS (
    SELECT event_id, 'trial_start' AS event_type, 'trial_start' AS family, user_id,
           trial_started_at AS conversion_time, ingested_at
    FROM trials WHERE trial_started_at IS NOT NULL
    UNION ALL
    SELECT payment_id, event_type,
           CASE WHEN event_type IN ('monthly_subscription', 'yearly_subscription') THEN 'subscription'
                ELSE event_type END,
           user_id, payment_at, ingested_at
    FROM (
        SELECT *,
               CASE WHEN payment_source = 'subscription' AND billing_frequency = 'annual' THEN 'yearly_subscription'
                    WHEN payment_source = 'subscription' THEN 'monthly_subscription'
                    WHEN plan_code = '10' THEN 'chat_purchase'
                    ELSE 'document_purchase' END AS event_type
        FROM payments
        WHERE payment_at IS NOT NULL AND payment_status = 'completed' AND amount > 0
          AND ((payment_source = 'subscription' AND payment_type = 'initial_subscription')
               OR (payment_type = 'order' AND payment_source = 'order')))
),
pairs AS (
    SELECT DISTINCT e.event_type, e.event_id, e.family, e.ingested_at, e.conversion_time, r.platform
    FROM events e
    LEFT JOIN dim_users du ON e.user_id = du.user_id
    LEFT JOIN dim_attribution da ON e.user_id = da.user_id
    CROSS JOIN (VALUES ('google_ads'), ('microsoft_ads')) r(platform)
    WHERE CASE r.platform WHEN 'google_ads' THEN COALESCE(du.conversion_gclid, da.first_touch_gclid)
                          ELSE COALESCE(du.conversion_msclkid, da.first_touch_msclkid) END <> ''
),
fails AS (
    SELECT CASE WHEN event_type IN ('monthly_subscription', 'yearly_subscription') THEN 'subscription'
                ELSE event_type END AS family, event_id, platform, sent_at
    FROM ad_conversion_log WHERE status = 'failed'
),
pending AS (
    SELECT DISTINCT d.day, p.platform, p.event_type, p.event_id
    FROM days d JOIN pairs p
      ON p.ingested_at < d.at AND p.conversion_time >= d.at - INTERVAL 30 DAY
    WHERE NOT EXISTS (SELECT 1 FROM ad_conversion_log l WHERE l.event_id = p.event_id AND l.platform = p.platform
                      AND l.status = 'sent' AND l.sent_at < d.at)
      AND (SELECT COUNT(*) FROM fails f WHERE f.event_id = p.event_id AND f.platform = p.platform
           AND f.family = p.family AND f.sent_at < d.at) < 3
)
SELECT g.day, g.platform, COALESCE(c.n, 0) AS pending
FROM (SELECT day, platform FROM days CROSS JOIN (VALUES ('google_ads'), ('microsoft_ads')) r(platform)) g
LEFT JOIN (SELECT day, platform, COUNT(*) AS n FROM pending GROUP BY ALL) c
  ON g.day = c.day AND g.platform = c.platform
