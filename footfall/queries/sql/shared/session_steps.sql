-- uses: steps
SELECT *,
       count(*) FILTER (event_type = 'LOGOUT') OVER (
         PARTITION BY user_id ORDER BY step
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS session_no,
       CASE event_type
         WHEN 'ADD_CART' THEN 1 WHEN 'REMOVE_CART' THEN -1 WHEN 'PURCHASE' THEN NULL ELSE 0
       END::BIGINT AS cart_step
FROM steps
