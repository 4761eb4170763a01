-- Lookback events whose conversion click id is exactly ''. Lookback is the 30 days before the run of 2026-01-01 00:00 UTC; 3 retries.
WITH events AS (
    SELECT event_id, 'trial_start' AS event_type, 'trial_start' AS family, user_id,
           trial_started_at AS conversion_time, CAST(0.0 AS DOUBLE) AS conversion_value
    FROM trials
    WHERE trial_started_at >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
    UNION ALL
    SELECT payment_id, event_type,
           CASE WHEN event_type IN ('monthly_subscription', 'yearly_subscription') THEN 'subscription'
                ELSE event_type END,
           user_id, payment_at, amount
    FROM (
        SELECT *,
               CASE WHEN payment_source = 'subscription' AND billing_frequency = 'annual' THEN 'yearly_subscription'
                    WHEN payment_source = 'subscription' THEN 'monthly_subscription'
                    WHEN plan_code = '10' THEN 'chat_purchase'
                    ELSE 'document_purchase' END AS event_type
        FROM payments
        WHERE payment_at >= TIMESTAMPTZ '2025-12-02 00:00:00+00' AND payment_status = 'completed' AND amount > 0
          AND ((payment_source = 'subscription' AND payment_type = 'initial_subscription')
               OR (payment_type = 'order' AND payment_source = 'order')))
),
ids AS (
    SELECT e.*, du.conversion_gclid, du.conversion_msclkid, da.first_touch_gclid, da.first_touch_msclkid,
           COALESCE(du.conversion_gclid, da.first_touch_gclid) AS gclid,
           COALESCE(du.conversion_msclkid, da.first_touch_msclkid) AS msclkid,
           du.email, du.first_name, du.last_name, du.city, du.state, du.country, du.zip_code
    FROM events e
    LEFT JOIN dim_users du ON e.user_id = du.user_id
    LEFT JOIN dim_attribution da ON e.user_id = da.user_id
)
SELECT event_type, event_id, platform, bool_or(COALESCE(first_touch, false)) AS has_first_touch
FROM (
    SELECT event_type, event_id, 'google_ads' AS platform, conversion_gclid = '' AS stuck,
           first_touch_gclid IS NOT NULL AND first_touch_gclid <> '' AS first_touch
    FROM ids WHERE gclid IS NOT NULL OR msclkid IS NOT NULL
    UNION ALL
    SELECT event_type, event_id, 'microsoft_ads', conversion_msclkid = '',
           first_touch_msclkid IS NOT NULL AND first_touch_msclkid <> ''
    FROM ids WHERE gclid IS NOT NULL OR msclkid IS NOT NULL)
GROUP BY ALL
HAVING bool_or(COALESCE(stuck, false))
