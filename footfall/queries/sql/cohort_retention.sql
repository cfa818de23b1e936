-- uses: usable_events
WITH visits AS (
    SELECT user_id, event_type, date_trunc('week', ts)::DATE AS week,
           min(date_trunc('week', ts)::DATE) OVER (PARTITION BY user_id) AS cohort_week
    FROM usable_events
), weeks AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users,
           unnest(range(((SELECT max(week) FROM visits) - cohort_week) // 7 + 1))::INT AS week_no
    FROM visits GROUP BY cohort_week
)
SELECT w.cohort_week, week_no, cohort_users, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'PURCHASE') AS buyers,
       count(DISTINCT user_id) / cohort_users AS retention
FROM weeks w LEFT JOIN visits v ON v.cohort_week = w.cohort_week AND week = w.cohort_week + 7 * week_no
GROUP BY w.cohort_week, week_no, cohort_users
