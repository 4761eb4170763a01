-- Ledger texts capped at 1000 (responses) and 2000 (errors) characters, cut text ending in '...'.
SELECT event_id, platform, status, sent_at,
       CASE WHEN length(api_response) > 1000 THEN substr(api_response, 1, 997) || '...' ELSE api_response END,
       CASE WHEN length(error_message) > 2000 THEN substr(error_message, 1, 1997) || '...' ELSE error_message END
FROM ad_conversion_log
