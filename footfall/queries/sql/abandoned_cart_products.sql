-- uses: sessions
WITH unsettled AS (
  FROM session_steps
  QUALIFY step > coalesce(
    max(step) FILTER (event_type = 'PURCHASE') OVER (PARTITION BY user_id, session_no), 0)),
carts AS (
  SELECT user_id, session_no, product, list(cart_step ORDER BY step) AS changes,
         max(ts) FILTER (event_type = 'ADD_CART') AS last_added_ts
  FROM unsettled WHERE product IS NOT NULL GROUP BY ALL)
SELECT user_id, session_no, product,
       list_reduce(changes, lambda cart, change: greatest(cart + change, 0), 0::BIGINT) AS units,
       last_added_ts, end_ts
FROM carts JOIN sessions USING (user_id, session_no) WHERE closed AND units > 0
