-- Google retraction payloads of queued retractions with a catalog resource (least per name).
SELECT o.event_id, c.resource_name AS conversion_action, 'RETRACTION' AS adjustment_type,
       o.original_event_id AS order_id,
       strftime(timezone('UTC', o.conversion_time), '%Y-%m-%d %H:%M:%S') || '+00:00' AS adjustment_date_time
FROM delivery_outbox o
JOIN (SELECT name, MIN(resource_name) AS resource_name FROM google_action_catalog GROUP BY name) c
  ON c.name = o.conversion_action
WHERE o.platform = 'google_ads' AND o.kind = 'retraction'
