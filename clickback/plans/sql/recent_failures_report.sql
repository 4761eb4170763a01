-- Twenty newest failed attempts.
SELECT event_id, event_type, platform, error_message, sent_at
FROM ad_conversion_log WHERE status = 'failed'
ORDER BY sent_at DESC NULLS LAST, event_id, platform
LIMIT 20
