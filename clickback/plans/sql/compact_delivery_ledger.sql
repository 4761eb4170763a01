-- Ledger rows about events since 2025-12-02, and each user's latest sent conversion per platform.
WITH originals AS (
    SELECT user_id, platform, event_id, conversion_time, sent_at,
           rank() OVER (PARTITION BY user_id, platform
                        ORDER BY conversion_time DESC, event_id DESC, sent_at DESC NULLS LAST) AS place
    FROM ad_conversion_log WHERE status = 'sent' AND event_type <> 'refund' AND user_id IS NOT NULL
)
SELECT l.* FROM ad_conversion_log l
WHERE event_id IN (SELECT event_id FROM trials WHERE trial_started_at >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
                   UNION ALL SELECT payment_id FROM payments WHERE payment_at >= TIMESTAMPTZ '2025-12-02 00:00:00+00')
   OR (status = 'sent' AND event_type <> 'refund' AND EXISTS (
       SELECT 1 FROM originals o
       WHERE o.place = 1 AND o.user_id = l.user_id AND o.platform = l.platform AND o.event_id = l.event_id
         AND o.conversion_time = l.conversion_time AND o.sent_at IS NOT DISTINCT FROM l.sent_at))
