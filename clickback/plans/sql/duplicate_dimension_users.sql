-- User ids repeated in a user dimension, with distinct whole rows.
SELECT 'dim_users' AS table_name, user_id, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_users d2 WHERE d2.user_id = d.user_id)) AS distinct_rows
FROM dim_users d GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_attribution', user_id, COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dim_attribution d2 WHERE d2.user_id = d.user_id))
FROM dim_attribution d GROUP BY user_id HAVING COUNT(*) > 1
