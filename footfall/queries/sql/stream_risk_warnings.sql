-- uses: steps = events_as_arrived, session_steps
SELECT seq, user_id, session_no, ts, arrived_at FROM session_steps
WINDOW so_far AS (PARTITION BY user_id, session_no ORDER BY step)
QUALIFY event_type = 'VIEW_PRODUCT'
  AND count(*) FILTER (event_type = 'VIEW_PRODUCT') OVER so_far = 5
  AND count(*) FILTER (event_type = 'ADD_CART') OVER so_far = 0
