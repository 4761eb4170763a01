-- Ledger rows recording each answered conversion.
-- Recorded at the run time 2026-01-01 07:30 UTC; texts truncated to 1000 and 2000 characters.
WITH outcomes AS (
    SELECT * FROM (
WITH latest AS (
    SELECT * FROM (SELECT DISTINCT * FROM delivery_responses WHERE platform = 'google_ads')
    QUALIFY ROW_NUMBER() OVER (PARTITION BY platform, kind, batch_id
                               ORDER BY received_at DESC, http_status DESC NULLS LAST, error_kind DESC NULLS LAST,
                                        error_text DESC NULLS LAST, body DESC NULLS LAST) = 1
),
answers AS (
    SELECT *, COALESCE(json_valid(body) AND regexp_matches(body, '^[ \t\r\n]*\{'), false) AS is_obj FROM latest
),
docs AS (
    SELECT platform, kind, batch_id,
           from_json(body, '{"partial_failure_error": {"details": [{"errors": [{"message": "VARCHAR",
               "location": {"field_path_elements": [{"field_name": "VARCHAR", "index": "BIGINT"}]}}]}]}}') AS d
    FROM answers WHERE error_kind IS NULL AND is_obj
),
flat AS (
    SELECT platform, kind, batch_id,
           flatten(list_transform(COALESCE(d.partial_failure_error.details, []), lambda x: COALESCE(x.errors, []))) AS errs
    FROM docs
),
named AS (
    SELECT platform, kind, batch_id, i AS pos, errs[i].message AS message,
           list_filter(COALESCE(errs[i].location.field_path_elements, []),
                       lambda e: e.field_name IN ('conversions', 'conversion_adjustments'))[1].index AS idx
    FROM flat, generate_series(1, len(errs)) g(i)
),
last AS (
    SELECT platform, kind, batch_id, idx, arg_max(message, pos) AS message, true AS named
    FROM named WHERE idx IS NOT NULL GROUP BY ALL
)
SELECT o.platform, o.kind, o.batch_id, o.batch_index, o.event_id,
       a.error_kind IS NULL AND a.is_obj AND l.named IS NULL AS success,
       CASE WHEN a.error_kind IS NOT NULL THEN a.error_text
            WHEN NOT a.is_obj THEN 'unparseable response'
            WHEN l.named THEN l.message
            ELSE 'OK' END AS message
FROM delivery_outbox o
JOIN answers a ON a.platform = o.platform AND a.kind = o.kind AND a.batch_id = o.batch_id
LEFT JOIN last l ON l.platform = o.platform AND l.kind = o.kind AND l.batch_id = o.batch_id
                AND l.idx = o.batch_index
WHERE o.platform = 'google_ads'
    )
    UNION ALL
    SELECT * FROM (
WITH latest AS (
    SELECT * FROM (SELECT DISTINCT * FROM delivery_responses WHERE platform = 'microsoft_ads')
    QUALIFY ROW_NUMBER() OVER (PARTITION BY platform, kind, batch_id
                               ORDER BY received_at DESC, http_status DESC NULLS LAST, error_kind DESC NULLS LAST,
                                        error_text DESC NULLS LAST, body DESC NULLS LAST) = 1
),
a AS (
    SELECT *,
           body IS NULL OR body = '' AS empty,
           COALESCE(json_valid(body) AND regexp_matches(body, '^[ \t\r\n]*\{'), false) AS is_obj
    FROM latest
),
b AS (
    SELECT *,
           CASE WHEN is_obj THEN json_exists(body, '$.error') ELSE false END AS err_present,
           CASE WHEN is_obj THEN json_type(body, '$.error') ELSE NULL END AS err_type
    FROM a
),
c AS (
    SELECT *,
           (NOT empty AND NOT is_obj) OR (err_present AND err_type <> 'OBJECT') AS unparseable,
           CASE WHEN is_obj AND err_type = 'OBJECT' THEN json_extract_string(body, '$.error.message') END AS err_message
    FROM b
),
fail AS (
    SELECT platform, kind, batch_id,
           CASE WHEN error_kind = 'timeout' AND kind = 'conversion' THEN 'CAPI request timed out'
                WHEN error_kind IS NOT NULL THEN error_text
                WHEN http_status = 200 THEN CASE WHEN NOT empty AND unparseable THEN 'unparseable response' END
                WHEN http_status = 400 OR (http_status = 401 AND kind <> 'conversion') THEN
                    CASE WHEN empty THEN '' WHEN unparseable THEN 'unparseable response'
                         ELSE COALESCE(err_message, substr(COALESCE(body, ''), 1, 200)) END
                WHEN http_status = 401 THEN 'CAPI authentication failed (invalid or expired token)'
                ELSE 'HTTP ' || COALESCE(CAST(http_status AS VARCHAR), 'None') || ': ' || substr(COALESCE(body, ''), 1, 200)
           END AS batch_fail,
           CASE WHEN error_kind IS NULL AND http_status = 200 AND is_obj AND err_type = 'OBJECT'
                THEN from_json(json_extract(body, '$.error.details'),
                               '[{"index": "BIGINT", "propertyName": "VARCHAR", "errorMessage": "VARCHAR"}]') END AS details
    FROM c
),
named AS (
    SELECT platform, kind, batch_id, i AS pos, details[i].index AS idx,
           COALESCE(details[i].propertyName, '') || ': ' || COALESCE(details[i].errorMessage, 'Unknown validation error') AS msg
    FROM fail, generate_series(1, COALESCE(len(details), 0)) g(i)
),
last AS (
    SELECT platform, kind, batch_id, idx, arg_max(msg, pos) AS msg FROM named WHERE idx IS NOT NULL GROUP BY ALL
)
SELECT o.platform, o.kind, o.batch_id, o.batch_index, o.event_id,
       f.batch_fail IS NULL AND l.msg IS NULL AS success,
       COALESCE(f.batch_fail, l.msg, 'OK') AS message
FROM delivery_outbox o
JOIN fail f ON f.platform = o.platform AND f.kind = o.kind AND f.batch_id = o.batch_id
LEFT JOIN last l ON l.platform = o.platform AND l.kind = o.kind AND l.batch_id = o.batch_id AND l.idx = o.batch_index
WHERE o.platform = 'microsoft_ads'
    )
)
SELECT o.event_id, CASE WHEN o.kind = 'retraction' THEN 'refund' ELSE o.event_type END AS event_type, o.platform,
       o.click_id, o.conversion_time, o.conversion_value, o.conversion_action, 'USD' AS currency_code,
       CASE WHEN NOT oc.success THEN 'failed' WHEN o.kind = 'retraction' THEN 'retracted' ELSE 'sent' END AS status,
       CASE WHEN oc.success THEN CASE WHEN length(oc.message) > 1000 THEN substr(oc.message, 1, 997) || '...'
                                      ELSE oc.message END END AS api_response,
       CASE WHEN NOT oc.success THEN CASE WHEN length(oc.message) > 2000 THEN substr(oc.message, 1, 1997) || '...'
                                          ELSE oc.message END END AS error_message,
       CASE WHEN o.kind = 'retraction' THEN o.original_event_id END AS original_event_id, o.user_id,
       TIMESTAMPTZ '2026-01-01 07:30:00+00' AS sent_at, TIMESTAMPTZ '2026-01-01 07:30:00+00' AS created_at
FROM outcomes oc
JOIN delivery_outbox o ON o.platform = oc.platform AND o.kind = oc.kind AND o.batch_id = oc.batch_id
                      AND o.batch_index = oc.batch_index
WHERE o.kind = 'conversion'
