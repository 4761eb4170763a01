-- Microsoft retraction events: zero value under the refund's id with a derived transaction id.
SELECT event_id, 'custom' AS event_type, conversion_action AS event_name,
       CAST(floor(epoch_us(conversion_time) / 1000000) AS BIGINT) AS event_time, 'G' AS ad_storage_consent,
       NULLIF(click_id, '') AS msclkid, CAST(NULL AS VARCHAR) AS em, 0.0 AS value, 'USD' AS currency,
       'retract_' || event_id AS transaction_id
FROM delivery_outbox WHERE platform = 'microsoft_ads' AND kind = 'retraction'
