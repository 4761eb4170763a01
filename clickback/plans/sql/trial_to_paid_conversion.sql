-- Weekly trial cohorts (Monday, UTC) and users paying a first subscription within 30 days of a trial that week.
WITH t AS (
    SELECT user_id, trial_started_at AS ts,
           CAST(date_trunc('week', timezone('UTC', trial_started_at)) AS DATE) AS week_start
    FROM trials WHERE user_id IS NOT NULL AND trial_started_at IS NOT NULL
),
p AS (
    SELECT user_id, payment_at FROM payments
    WHERE payment_type = 'initial_subscription' AND payment_status = 'completed' AND amount > 0
      AND user_id IS NOT NULL AND payment_at IS NOT NULL
),
per_user AS (
    SELECT week_start, user_id,
           bool_or(EXISTS (SELECT 1 FROM p WHERE p.user_id = t.user_id AND p.payment_at >= t.ts
                           AND p.payment_at < t.ts + INTERVAL 30 DAY)) AS converted
    FROM t GROUP BY ALL
)
SELECT week_start, COUNT(*) AS trial_users, COUNT(*) FILTER (WHERE converted) AS converted_users
FROM per_user GROUP BY week_start
