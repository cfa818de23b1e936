-- uses: windowed
SELECT user_id, count(DISTINCT agent_id) AS agents, count(DISTINCT agent_type) AS agent_types,
       count(*) AS total_events,
       count(DISTINCT window_start) FILTER (senders > 1) AS clashing_windows
FROM (
  SELECT *, count(DISTINCT agent_id) OVER (PARTITION BY user_id, window_start) AS senders
  FROM windowed WHERE agent_id IS NOT NULL)
GROUP BY user_id HAVING agents > 1
