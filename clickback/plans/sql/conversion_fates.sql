WITH facts AS (
    SELECT DISTINCT 'trial_start' AS event_type, event_id, user_id, trial_started_at AS happened, 0.0 AS value, ingested_at FROM trials
    UNION ALL
    SELECT DISTINCT CASE WHEN payment_source = 'order' THEN if(plan_code IS NOT DISTINCT FROM '10', 'chat_purchase', 'document_purchase')
                         ELSE if(billing_frequency IS NOT DISTINCT FROM 'annual', 'yearly_subscription', 'monthly_subscription') END,
           payment_id, user_id, payment_at, amount, ingested_at
    FROM payments
    WHERE payment_status = 'completed' AND amount > 0
      AND (payment_type, payment_source) IN (('order', 'order'), ('initial_subscription', 'subscription'))
), clicks AS (
    SELECT f.event_type, f.event_id,
           bool_or(coalesce(u.conversion_gclid, a.first_touch_gclid, '') <> '') AS google,
           bool_or(coalesce(u.conversion_msclkid, a.first_touch_msclkid, '') <> '') AS microsoft
    FROM facts f LEFT JOIN dim_users u ON u.user_id = f.user_id LEFT JOIN dim_attribution a ON a.user_id = f.user_id
    GROUP BY ALL
), pairs AS (
    SELECT f.*, p.platform, if(p.platform = 'google_ads', c.google, c.microsoft) AS clicked
    FROM facts f JOIN clicks c USING (event_type, event_id) CROSS JOIN (VALUES ('google_ads'), ('microsoft_ads')) p(platform)
), judged AS (
    SELECT *, CASE
        WHEN (event_id, platform) IN (SELECT (event_id, platform) FROM ad_conversion_log WHERE status = 'sent')
            THEN if((event_id, platform) IN (SELECT (original_event_id, platform) FROM ad_conversion_log
                                             WHERE status = 'retracted' AND original_event_id IS NOT NULL), 'retracted', 'sent')
        WHEN NOT clicked THEN 'no_click_id'
        WHEN (SELECT count(*) FROM ad_conversion_log l
              WHERE l.event_id = pairs.event_id AND l.platform = pairs.platform AND l.status = 'failed'
                AND split_part(l.event_type, 'ly_', 2) = split_part(pairs.event_type, 'ly_', 2)
                AND (l.event_type = pairs.event_type OR l.event_type LIKE '%ly_subscription')) >= 3 THEN 'exhausted'
        WHEN happened >= TIMESTAMP '2025-12-02' THEN 'open'
        WHEN (event_type, event_id, platform) IN (
            SELECT (event_type, event_id, platform) FROM run_history
            WHERE if(platform = 'google_ads', resource_name, action_name) IS NULL) THEN 'held_back'
        WHEN epoch_us(ingested_at) - epoch_us(happened) > 2592000000000 THEN 'late'
        ELSE 'missed' END AS fate
    FROM pairs
)
SELECT date_trunc('month', happened)::DATE AS month, platform, event_type, fate, count(*) AS events, sum(value) AS value
FROM judged GROUP BY ALL
