-- One request per outbox batch with ordered event ids and the platform flags.
SELECT platform, kind, batch_id, list(event_id ORDER BY batch_index) AS event_ids, COUNT(*) AS n_rows,
       CASE WHEN platform = 'google_ads' THEN true END AS partial_failure,
       CASE WHEN platform <> 'google_ads' THEN true END AS continue_on_validation_error,
       COUNT(*) > CASE WHEN platform = 'google_ads' THEN 2000 ELSE 1000 END AS over_cap
FROM delivery_outbox GROUP BY platform, kind, batch_id
