-- Outcomes on 2025-12-31 (UTC) per platform, zeros included, and total failures.
WITH c AS (
    SELECT p.platform,
           COUNT(l.status) FILTER (WHERE l.status = 'sent') AS sent,
           COUNT(l.status) FILTER (WHERE l.status = 'retracted') AS retracted,
           COUNT(l.status) FILTER (WHERE l.status = 'failed') AS failed
    FROM (VALUES ('google_ads'), ('microsoft_ads')) p(platform)
    LEFT JOIN ad_conversion_log l
        ON l.platform = p.platform AND CAST(timezone('UTC', l.sent_at) AS DATE) = DATE '2025-12-31'
    GROUP BY p.platform
)
SELECT platform, sent, retracted, failed, SUM(failed) OVER () AS total_failed FROM c
