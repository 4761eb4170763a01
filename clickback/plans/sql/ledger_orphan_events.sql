-- Non-refund ledger entries whose event id is neither a trial nor a payment.
SELECT event_id, platform, event_type, COUNT(*) AS n, MIN(sent_at) AS first_sent_at
FROM ad_conversion_log l
WHERE event_type <> 'refund'
  AND NOT EXISTS (SELECT 1 FROM trials t WHERE t.event_id = l.event_id)
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.payment_id = l.event_id)
GROUP BY ALL
