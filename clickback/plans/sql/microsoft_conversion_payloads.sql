-- Microsoft conversion events per queued conversion and matching dim_users row, hashed email included.
WITH u AS (
    SELECT user_id, lower(trim(email, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS e FROM dim_users
),
h AS (
    SELECT user_id,
           CASE WHEN strpos(e, '@') > 0 AND length(substr(e, strpos(e, '@') + 1)) > 0 THEN sha256(
               CASE WHEN substr(e, strpos(e, '@') + 1) IN ('gmail.com', 'googlemail.com')
                    THEN replace(split_part(split_part(e, '@', 1), '+', 1), '.', '')
                    ELSE split_part(e, '@', 1) END || '@' || substr(e, strpos(e, '@') + 1)) END AS em
    FROM u
)
SELECT o.event_id, 'custom' AS event_type, o.conversion_action AS event_name,
       CAST(floor(epoch_us(o.conversion_time) / 1000000) AS BIGINT) AS event_time, 'G' AS ad_storage_consent,
       NULLIF(o.click_id, '') AS msclkid, h.em, o.conversion_value AS value, 'USD' AS currency,
       CAST(NULL AS VARCHAR) AS transaction_id
FROM delivery_outbox o LEFT JOIN h ON h.user_id = o.user_id
WHERE o.platform = 'microsoft_ads' AND o.kind = 'conversion'
