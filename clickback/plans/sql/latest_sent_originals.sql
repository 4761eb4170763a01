-- Newest sent non-refund ledger row per user and platform.
SELECT user_id, platform, event_id, event_type, click_id, conversion_time, conversion_action, sent_at
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, platform
                                 ORDER BY conversion_time DESC, event_id DESC, sent_at DESC NULLS LAST) AS rn
    FROM ad_conversion_log
    WHERE status = 'sent' AND event_type <> 'refund' AND user_id IS NOT NULL
)
WHERE rn = 1
