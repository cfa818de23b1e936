-- uses: session_steps
WITH viewed AS (
  SELECT DISTINCT user_id, session_no, product FROM session_steps
  WHERE event_type = 'VIEW_PRODUCT')
SELECT one.product,
       (row_number() OVER (PARTITION BY one.product ORDER BY count(*) DESC, other.product))::INT
         AS place,
       other.product AS other_product, count(*) AS sessions
FROM viewed one JOIN viewed other USING (user_id, session_no)
WHERE one.product <> other.product
GROUP BY one.product, other.product QUALIFY place <= 5
