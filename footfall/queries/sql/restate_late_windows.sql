-- uses: windowed = events_by_hour, window_figures
SELECT window_start, total_events, active_users, conversion_pct, first_total,
       CASE first_total WHEN total_events THEN 'unchanged' WHEN 0 THEN 'added' ELSE 'restated' END
         AS status
FROM window_figures JOIN (
  SELECT window_start, count(*) FILTER (arrived_at < window_start + INTERVAL 1 HOUR) AS first_total
  FROM windowed GROUP BY window_start) USING (window_start)
