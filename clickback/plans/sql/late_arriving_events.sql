-- Trials and payments per UTC event month: total, loaded more than 30 days late, dated ahead of load.
SELECT source, CAST(date_trunc('month', timezone('UTC', t)) AS DATE) AS event_month, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(t) > 2592000000000) AS late,
       COUNT(*) FILTER (WHERE t > ingested_at) AS ahead
FROM (SELECT 'trials' AS source, trial_started_at AS t, ingested_at FROM trials
      UNION ALL SELECT 'payments', payment_at, ingested_at FROM payments)
WHERE t IS NOT NULL
GROUP BY ALL
