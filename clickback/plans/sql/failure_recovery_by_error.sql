-- Failures by error text without its numbers, and the deliveries that succeeded after them.
WITH failures AS (
    SELECT DISTINCT *, regexp_replace(error_message, '[0-9]+', '#', 'g') AS error_pattern
    FROM ad_conversion_log WHERE status = 'failed'
), deliveries AS (
    SELECT platform, error_pattern, event_id, count(*) AS failures, min(sent_at) AS failed_at
    FROM failures GROUP BY ALL
)
SELECT platform, error_pattern, sum(failures)::BIGINT AS failures, count(*) AS deliveries,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM ad_conversion_log l
           WHERE l.event_id = d.event_id AND l.platform = d.platform AND l.status IN ('sent', 'retracted')
             AND l.sent_at > d.failed_at)) AS recovered
FROM deliveries d GROUP BY platform, error_pattern
