-- One row per ledger row and broken rule.
SELECT event_id, platform, status, sent_at, reason FROM (
    SELECT *, 'missing_required' AS reason FROM ad_conversion_log
    WHERE event_id IS NULL OR event_type IS NULL OR platform IS NULL OR conversion_time IS NULL OR status IS NULL
    UNION ALL
    SELECT *, 'unknown_status' FROM ad_conversion_log
    WHERE status IS NOT NULL AND status NOT IN ('sent', 'failed', 'retracted')
    UNION ALL
    SELECT *, 'unknown_platform' FROM ad_conversion_log
    WHERE platform IS NOT NULL AND platform NOT IN ('google_ads', 'microsoft_ads')
    UNION ALL
    SELECT *, 'unknown_event_type' FROM ad_conversion_log
    WHERE event_type IS NOT NULL AND event_type NOT IN ('trial_start', 'monthly_subscription', 'yearly_subscription',
                                                        'document_purchase', 'chat_purchase', 'refund')
    UNION ALL
    SELECT *, 'retracted_non_refund' FROM ad_conversion_log WHERE status = 'retracted' AND event_type <> 'refund'
    UNION ALL
    SELECT *, 'refund_without_original' FROM ad_conversion_log
    WHERE event_type = 'refund' AND original_event_id IS NULL
)
