-- uses: sessions
WITH tested AS (
  SELECT user_id, session_no, end_ts, audience, rule_id, at_least, at_most,
         CASE counter
           WHEN 'view_count' THEN view_count WHEN 'category_views' THEN category_views
           WHEN 'cart_adds' THEN cart_adds WHEN 'purchases' THEN purchases
           WHEN 'open_cart' THEN open_cart WHEN 'max_purchase' THEN max_purchase
           WHEN 'lifetime_purchases' THEN lifetime_purchases
         END AS amount
  FROM sessions JOIN audience_rules ON closed)
SELECT user_id, session_no, audience, end_ts,
       (row_number() OVER (PARTITION BY user_id, session_no ORDER BY min(rule_id)))::INT AS place
FROM tested GROUP BY user_id, session_no, audience, end_ts
HAVING bool_and(amount IS NOT NULL
  AND (at_least IS NULL OR isnan(at_least) OR amount >= at_least)
  AND (at_most IS NULL OR isnan(at_most) OR amount <= at_most))
