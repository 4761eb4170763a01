-- Every trial and payment of the whole history in the five conversion types.
SELECT event_id, 'trial_start' AS event_type, user_id, trial_started_at AS conversion_time,
       CAST(0.0 AS DOUBLE) AS conversion_value
FROM trials
UNION ALL
SELECT payment_id,
       CASE WHEN payment_source = 'subscription' AND billing_frequency = 'annual' THEN 'yearly_subscription'
            WHEN payment_source = 'subscription' THEN 'monthly_subscription'
            WHEN plan_code = '10' THEN 'chat_purchase'
            ELSE 'document_purchase' END,
       user_id, payment_at, amount
FROM payments
WHERE payment_status = 'completed' AND amount > 0
  AND ((payment_source = 'subscription' AND payment_type = 'initial_subscription')
       OR (payment_type = 'order' AND payment_source = 'order'))
