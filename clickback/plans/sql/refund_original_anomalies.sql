-- Refund matches (whole history) whose original is later than the refund, already retracted by
-- another refund, or shared with another refund on the same platform.
WITH originals AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, platform
                                     ORDER BY conversion_time DESC, event_id DESC, sent_at DESC NULLS LAST) AS rn
        FROM ad_conversion_log WHERE status = 'sent' AND event_type <> 'refund' AND user_id IS NOT NULL)
    WHERE rn = 1
),
m AS (
    SELECT p.payment_id AS event_id, o.platform, o.event_id AS original_event_id, p.payment_at AS conversion_time,
           o.conversion_time AS original_conversion_time
    FROM payments p JOIN originals o ON p.user_id = o.user_id
    WHERE p.payment_type IN ('refund', 'order_refund') AND p.amount < 0
)
SELECT DISTINCT event_id, platform, 'original_after_refund' AS anomaly, original_event_id
FROM m WHERE original_conversion_time > conversion_time
UNION
SELECT DISTINCT event_id, platform, 'original_already_retracted', original_event_id
FROM m WHERE EXISTS (SELECT 1 FROM ad_conversion_log l WHERE l.status = 'retracted' AND l.platform = m.platform
                     AND l.original_event_id = m.original_event_id AND l.event_id <> m.event_id)
UNION
SELECT DISTINCT event_id, platform, 'shared_original', original_event_id
FROM m WHERE EXISTS (SELECT 1 FROM m m2 WHERE m2.platform = m.platform
                     AND m2.original_event_id = m.original_event_id AND m2.event_id <> m.event_id)
