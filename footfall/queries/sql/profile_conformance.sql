-- uses: sessions
WITH by_event AS (
  SELECT agent_type, count(seq) AS total_events,
         count(seq) FILTER (CASE
           WHEN active_from <= active_to THEN hour(ts) < active_from OR hour(ts) >= active_to
           WHEN active_from > active_to THEN hour(ts) < active_from AND hour(ts) >= active_to
         END) AS off_hours_events,
         count(*) FILTER (event_type = 'PURCHASE' AND isfinite(price)) AS orders,
         count(*) FILTER (event_type = 'PURCHASE' AND isfinite(price)
           AND (price < min_order AND NOT isnan(min_order) OR price > max_order)) AS odd_orders
  FROM shopper_profiles LEFT JOIN usable_events USING (agent_type) GROUP BY agent_type),
by_session AS (
  SELECT agent_type, count(*) FILTER (closed) AS sessions,
         count(*) FILTER (closed AND view_count NOT BETWEEN min_views AND max_views) AS odd_sessions
  FROM shopper_profiles LEFT JOIN sessions USING (agent_type) GROUP BY agent_type)
SELECT * FROM by_event JOIN by_session USING (agent_type)
