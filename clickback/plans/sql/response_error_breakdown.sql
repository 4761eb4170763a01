-- Latest answer per batch grouped by platform, kind, status and error kind, with outbox rows covered.
WITH latest AS (
    SELECT * FROM (SELECT DISTINCT * FROM delivery_responses)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY platform, kind, batch_id
                               ORDER BY received_at DESC, http_status DESC NULLS LAST, error_kind DESC NULLS LAST,
                                        error_text DESC NULLS LAST, body DESC NULLS LAST) = 1
),
sizes AS (SELECT platform, kind, batch_id, COUNT(*) AS n FROM delivery_outbox GROUP BY ALL)
SELECT l.platform, l.kind, l.http_status, l.error_kind, COUNT(*) AS batches,
       CAST(COALESCE(SUM(s.n), 0) AS BIGINT) AS rows_covered
FROM latest l LEFT JOIN sizes s ON l.platform = s.platform AND l.kind = s.kind AND l.batch_id = s.batch_id
GROUP BY ALL
