-- Outbox batches without any stored answer.
SELECT o.platform, o.kind, o.batch_id, COUNT(*) AS n_rows,
       MIN(CASE WHEN o.batch_index = 0 THEN o.event_id END) AS first_event_id
FROM delivery_outbox o
WHERE NOT EXISTS (SELECT 1 FROM delivery_responses r
                  WHERE r.platform = o.platform AND r.kind = o.kind AND r.batch_id = o.batch_id)
GROUP BY ALL
