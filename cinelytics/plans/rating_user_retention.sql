-- Users who rate again, by starting month and months since then.
WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', to_timestamp(rated_at) AT TIME ZONE 'UTC') AS DATE) AS month
    FROM rating_log WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
), started AS (
    SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id
), cohorts AS (
    SELECT cohort, count(*) AS cohort_users FROM started GROUP BY cohort
), every AS (
    SELECT cohort, cohort_users,
           CAST(unnest(generate_series(cohort, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM cohorts
), back AS (
    SELECT cohort, month, count(*) AS n FROM active JOIN started USING (user_id) GROUP BY cohort, month
)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_users,
       coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_users AS retention
FROM every LEFT JOIN back USING (cohort, month)
