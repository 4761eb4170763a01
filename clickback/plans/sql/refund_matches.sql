-- Every refund of the whole history paired with its user's latest sent conversion per platform.
WITH originals AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, platform
                                     ORDER BY conversion_time DESC, event_id DESC, sent_at DESC NULLS LAST) AS rn
        FROM ad_conversion_log
        WHERE status = 'sent' AND event_type <> 'refund' AND user_id IS NOT NULL)
    WHERE rn = 1
)
SELECT p.payment_id AS event_id, 'refund' AS event_type, p.user_id, p.payment_at AS conversion_time,
       p.amount AS conversion_value, o.event_id AS original_event_id, o.platform, o.click_id,
       o.conversion_time AS original_conversion_time, o.conversion_action AS original_conversion_action
FROM payments p JOIN originals o ON p.user_id = o.user_id
WHERE p.payment_type IN ('refund', 'order_refund') AND p.amount < 0
