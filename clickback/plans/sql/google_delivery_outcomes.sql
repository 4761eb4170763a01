-- One outcome per answered Google outbox row: error kind or unparseable body fails the batch, otherwise the
-- last partial-failure error naming a row by its first 'conversions'/'conversion_adjustments' index fails it.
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
