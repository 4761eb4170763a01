-- Events landed by 2026-01-01 that can be sent somewhere, and those without a ledger row on one of their platforms.
WITH facts AS (
    SELECT 'trials' AS source, event_id, user_id, ingested_at FROM trials
    WHERE trial_started_at >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
    UNION ALL
    SELECT 'payments', payment_id, user_id, ingested_at FROM payments
    WHERE payment_at >= TIMESTAMPTZ '2025-12-02 00:00:00+00' AND payment_status = 'completed' AND amount > 0
      AND (payment_type, payment_source) IN (('initial_subscription', 'subscription'), ('order', 'order'))
), ids AS (
    SELECT source, event_id, ingested_at,
           unnest([{'platform': 'google_ads', 'id': coalesce(conversion_gclid, first_touch_gclid)},
                   {'platform': 'microsoft_ads', 'id': coalesce(conversion_msclkid, first_touch_msclkid)}], recursive := true)
    FROM facts LEFT JOIN dim_users USING (user_id) LEFT JOIN dim_attribution USING (user_id)
    WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
), events AS (
    SELECT source, event_id, min(ingested_at) AS landed_at,
           bool_or((event_id, platform) NOT IN (SELECT (event_id, platform) FROM ad_conversion_log)) AS waits
    FROM ids WHERE id <> '' GROUP BY ALL
)
SELECT s.source, count(event_id) AS landed, count(event_id) FILTER (WHERE waits) AS unrecorded,
       min(landed_at) FILTER (WHERE waits) AS oldest_landed_at,
       floor(epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch(min(landed_at) FILTER (WHERE waits)))::BIGINT AS lag_seconds
FROM (VALUES ('trials'), ('payments')) s(source) LEFT JOIN events USING (source) GROUP BY s.source
