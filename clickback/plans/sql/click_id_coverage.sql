-- Per conversion type over the whole history: events with a usable click id and its source.
WITH events AS (
    SELECT event_id, 'trial_start' AS event_type, user_id FROM trials
    UNION ALL
    SELECT payment_id,
           CASE WHEN payment_source = 'subscription' AND billing_frequency = 'annual' THEN 'yearly_subscription'
                WHEN payment_source = 'subscription' THEN 'monthly_subscription'
                WHEN plan_code = '10' THEN 'chat_purchase'
                ELSE 'document_purchase' END,
           user_id
    FROM payments
    WHERE payment_status = 'completed' AND amount > 0
      AND ((payment_source = 'subscription' AND payment_type = 'initial_subscription')
           OR (payment_type = 'order' AND payment_source = 'order'))
),
per_event AS (
    SELECT e.event_type, e.event_id,
           bool_or(COALESCE(COALESCE(du.conversion_gclid, da.first_touch_gclid) <> '', false)) AS g,
           bool_or(du.conversion_gclid IS NOT NULL) AS gc,
           bool_or(COALESCE(COALESCE(du.conversion_msclkid, da.first_touch_msclkid) <> '', false)) AS m,
           bool_or(du.conversion_msclkid IS NOT NULL) AS mc
    FROM events e
    LEFT JOIN dim_users du ON e.user_id = du.user_id
    LEFT JOIN dim_attribution da ON e.user_id = da.user_id
    GROUP BY ALL
)
SELECT event_type, COUNT(*) AS events, COUNT(*) FILTER (WHERE g) AS with_gclid,
       COUNT(*) FILTER (WHERE gc) AS from_conversion_gclid, COUNT(*) FILTER (WHERE m) AS with_msclkid,
       COUNT(*) FILTER (WHERE mc) AS from_conversion_msclkid, COUNT(*) FILTER (WHERE g OR m) AS with_any
FROM per_event GROUP BY event_type
