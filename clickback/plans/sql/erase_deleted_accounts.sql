-- The ledger without the user and click ids of accounts missing from the user table.
SELECT event_id, event_type, platform,
       CASE WHEN user_id IS NULL OR user_id IN (SELECT user_id FROM dim_users) THEN click_id END AS click_id,
       conversion_time, conversion_value, conversion_action, currency_code, status, api_response, error_message, original_event_id,
       CASE WHEN user_id IN (SELECT user_id FROM dim_users) THEN user_id END AS user_id,
       sent_at, created_at
FROM ad_conversion_log
