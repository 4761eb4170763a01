-- Seconds from outbox preparation to the latest stored answer, per platform and kind.
WITH latest AS (
    SELECT platform, kind, batch_id, MAX(received_at) AS received_at FROM delivery_responses GROUP BY ALL
),
prepared AS (SELECT platform, kind, batch_id, MIN(prepared_at) AS prepared_at FROM delivery_outbox GROUP BY ALL),
d AS (
    SELECT p.platform, p.kind, (epoch_us(l.received_at) - epoch_us(p.prepared_at)) / 1000000.0 AS delay
    FROM prepared p JOIN latest l ON l.platform = p.platform AND l.kind = p.kind AND l.batch_id = p.batch_id
)
SELECT platform, kind, COUNT(*) AS batches, AVG(delay) AS avg_seconds, MAX(delay) AS max_seconds FROM d GROUP BY ALL
