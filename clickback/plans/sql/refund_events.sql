-- Every refund payment of the whole history, value negative.
SELECT payment_id AS event_id, 'refund' AS event_type, user_id, payment_at AS conversion_time,
       amount AS conversion_value
FROM payments
WHERE payment_type IN ('refund', 'order_refund') AND amount < 0
