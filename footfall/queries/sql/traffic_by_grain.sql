-- uses: usable_events
SELECT grain, date_trunc(grain, ts) AS window_start, count(*) AS total_events,
       floor(count(*) / seconds * 100 + 0.5) / 100 AS events_per_second,
       count(DISTINCT user_id) AS active_users
FROM (
  SELECT ts, user_id, unnest(['minute', 'hour', 'day']) AS grain,
         unnest([60, 3600, 86400]) AS seconds
  FROM usable_events)
GROUP BY grain, seconds, window_start
