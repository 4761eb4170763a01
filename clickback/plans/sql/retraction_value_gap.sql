-- Refunded value and the value of the originals that Google cancelled, by UTC month.
WITH retractions AS (
    SELECT DISTINCT * FROM ad_conversion_log
    WHERE platform = 'google_ads' AND status = 'retracted' AND sent_at IS NOT NULL
), refunded AS (
    SELECT date_trunc('month', timezone('UTC', sent_at))::DATE AS month, count(*) AS retractions,
           0 - sum(coalesce(conversion_value, 0)) AS refunded_value
    FROM retractions GROUP BY 1
), sends AS (
    SELECT event_id, conversion_value,
           row_number() OVER (PARTITION BY event_id
                              ORDER BY sent_at DESC NULLS LAST, conversion_value DESC NULLS LAST) AS place
    FROM ad_conversion_log WHERE platform = 'google_ads' AND status = 'sent' AND event_type <> 'refund'
), cancelled AS (
    SELECT date_trunc('month', timezone('UTC', first_at))::DATE AS month, sum(coalesce(conversion_value, 0)) AS cancelled_value
    FROM (SELECT original_event_id, min(sent_at) AS first_at FROM retractions
          WHERE original_event_id IS NOT NULL GROUP BY 1) o
    LEFT JOIN sends s ON s.event_id = o.original_event_id AND s.place = 1
    GROUP BY 1
)
SELECT month, retractions, refunded_value, coalesce(cancelled_value, 0) AS cancelled_value,
       coalesce(cancelled_value, 0) - refunded_value AS gap
FROM refunded LEFT JOIN cancelled USING (month)
