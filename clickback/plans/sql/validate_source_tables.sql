-- Per source: rows, null keys, repeated keys, exact repeats, null event times.
SELECT 'trials' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE event_id IS NULL) AS null_keys,
       COUNT(event_id) - COUNT(DISTINCT event_id) AS repeated_keys,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trials)) AS exact_repeats,
       COUNT(*) FILTER (WHERE trial_started_at IS NULL) AS null_times
FROM trials
UNION ALL
SELECT 'payments', COUNT(*), COUNT(*) FILTER (WHERE payment_id IS NULL), COUNT(payment_id) - COUNT(DISTINCT payment_id),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments)), COUNT(*) FILTER (WHERE payment_at IS NULL)
FROM payments
UNION ALL
SELECT 'dim_users', COUNT(*), COUNT(*) FILTER (WHERE user_id IS NULL), COUNT(user_id) - COUNT(DISTINCT user_id),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_users)), 0
FROM dim_users
UNION ALL
SELECT 'dim_attribution', COUNT(*), COUNT(*) FILTER (WHERE user_id IS NULL), COUNT(user_id) - COUNT(DISTINCT user_id),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_attribution)), 0
FROM dim_attribution
UNION ALL
SELECT 'ad_conversion_log', COUNT(*), COUNT(*) FILTER (WHERE event_id IS NULL),
       COUNT(event_id) - COUNT(DISTINCT event_id),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ad_conversion_log)),
       COUNT(*) FILTER (WHERE conversion_time IS NULL)
FROM ad_conversion_log
