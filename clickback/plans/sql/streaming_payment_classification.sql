-- Distinct payments classified into conversion types.
SELECT DISTINCT payment_id AS event_id,
       CASE WHEN payment_source = 'subscription' AND billing_frequency = 'annual' THEN 'yearly_subscription'
            WHEN payment_source = 'subscription' THEN 'monthly_subscription'
            WHEN plan_code = '10' THEN 'chat_purchase'
            ELSE 'document_purchase' END AS event_type,
       user_id, payment_at AS conversion_time, amount AS conversion_value
FROM payments
WHERE payment_status = 'completed' AND amount > 0
  AND ((payment_source = 'subscription' AND payment_type = 'initial_subscription')
       OR (payment_type = 'order' AND payment_source = 'order'))
