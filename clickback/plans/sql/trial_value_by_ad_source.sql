-- What trials earn in their first 30 days, per month of their start and ad source.
WITH started AS (
    SELECT DISTINCT event_id, user_id, trial_started_at AS began FROM trials
    WHERE user_id IS NOT NULL AND trial_started_at IS NOT NULL
),
money AS (
    SELECT DISTINCT payment_id, user_id, payment_at, amount FROM payments
    WHERE (payment_status = 'completed' AND amount > 0 AND payment_type IN ('initial_subscription', 'renewal', 'order'))
       OR (payment_type IN ('refund', 'order_refund') AND amount < 0)
),
earned AS (
    SELECT (SELECT max({'began': s.began, 'event_id': s.event_id}) FROM started s
            WHERE s.user_id = m.user_id AND s.began <= m.payment_at) AS trial, payment_at, amount
    FROM money m
),
per_trial AS (
    SELECT trial.event_id AS event_id, SUM(amount) AS revenue, bool_or(amount > 0) AS paying
    FROM earned WHERE payment_at < trial.began + INTERVAL 30 DAY GROUP BY ALL
),
clicks AS (
    SELECT event_id,
           coalesce(bool_or(coalesce(conversion_gclid, first_touch_gclid) <> ''), false) AS google,
           coalesce(bool_or(coalesce(conversion_msclkid, first_touch_msclkid) <> ''), false) AS microsoft
    FROM started LEFT JOIN dim_users USING (user_id) LEFT JOIN dim_attribution USING (user_id) GROUP BY event_id
)
SELECT CAST(date_trunc('month', timezone('UTC', began)) AS DATE) AS month,
       CASE WHEN google AND microsoft THEN 'both' WHEN google THEN 'google_ads' WHEN microsoft THEN 'microsoft_ads' ELSE 'none' END AS ad_source,
       COUNT(*) AS trials, COUNT(*) FILTER (WHERE paying) AS paying_trials,
       coalesce(SUM(revenue), 0.0) AS revenue, coalesce(SUM(revenue), 0.0) / COUNT(*) AS value_per_trial
FROM started JOIN clicks USING (event_id) LEFT JOIN per_trial USING (event_id)
WHERE began < TIMESTAMPTZ '2025-12-02 00:00:00+00'
GROUP BY ALL
