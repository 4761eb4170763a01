-- Matched refunds per platform: retracted, failed only, or pending.
WITH originals AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, platform
                                     ORDER BY conversion_time DESC, event_id DESC, sent_at DESC NULLS LAST) AS rn
        FROM ad_conversion_log WHERE status = 'sent' AND event_type <> 'refund' AND user_id IS NOT NULL)
    WHERE rn = 1
),
pairs AS (
    SELECT DISTINCT p.payment_id AS event_id, o.platform
    FROM payments p JOIN originals o ON p.user_id = o.user_id
    WHERE p.payment_type IN ('refund', 'order_refund') AND p.amount < 0
),
st AS (
    SELECT pr.platform,
           CASE WHEN EXISTS (SELECT 1 FROM ad_conversion_log l WHERE l.event_id = pr.event_id
                             AND l.platform = pr.platform AND l.status IN ('sent', 'retracted')) THEN 'retracted'
                WHEN EXISTS (SELECT 1 FROM ad_conversion_log l WHERE l.event_id = pr.event_id
                             AND l.platform = pr.platform AND l.status = 'failed') THEN 'failed_only'
                ELSE 'pending' END AS state
    FROM pairs pr
)
SELECT p.platform, COUNT(st.state) AS matched,
       COUNT(st.state) FILTER (WHERE st.state = 'retracted') AS retracted,
       COUNT(st.state) FILTER (WHERE st.state = 'failed_only') AS failed_only,
       COUNT(st.state) FILTER (WHERE st.state = 'pending') AS pending
FROM (VALUES ('google_ads'), ('microsoft_ads')) p(platform) LEFT JOIN st ON st.platform = p.platform
GROUP BY p.platform
