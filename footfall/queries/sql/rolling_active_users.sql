-- uses: usable_events
WITH active AS (SELECT DISTINCT user_id, ts::DATE AS event_date FROM usable_events),
standing AS (
  SELECT today.event_date, today.event_date - max(active.event_date) AS idle_days,
         min(active.event_date) = today.event_date AS is_new
  FROM (SELECT DISTINCT event_date FROM active) today
  JOIN active ON active.event_date <= today.event_date
  GROUP BY today.event_date, user_id)
SELECT event_date, count(*) FILTER (idle_days = 0) AS active_users,
       count(*) FILTER (idle_days < 7) AS weekly_users, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (idle_days = 7) AS lapsed_users
FROM standing GROUP BY event_date
