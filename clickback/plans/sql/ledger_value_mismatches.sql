-- Sent payment conversions whose value or time differs from the source payment; exact repeats once.
SELECT l.event_id, l.platform, l.sent_at, l.conversion_value AS ledger_value, p.amount AS source_amount,
       l.conversion_time AS ledger_time, p.payment_at AS source_time
FROM (SELECT DISTINCT * FROM ad_conversion_log
      WHERE status = 'sent' AND event_type NOT IN ('trial_start', 'refund')) l
JOIN (SELECT DISTINCT payment_id, amount, payment_at FROM payments) p ON p.payment_id = l.event_id
WHERE l.conversion_value IS DISTINCT FROM p.amount OR l.conversion_time IS DISTINCT FROM p.payment_at
