-- uses: session_steps, starting_state
-- The cart is replayed step by step. A purchase is a null step, which leaves 0.
WITH own AS (
  SELECT user_id, session_no,
         bool_or(event_type = 'LOGOUT') AS closed,
         min(ts) AS start_ts,
         last(ts ORDER BY step) AS end_ts,
         last(seq ORDER BY step) AS end_seq,
         last(stamp ORDER BY step) AS stamp,
         last(agent_type ORDER BY step) AS agent_type,
         max(step) AS end_step,
         count(*) AS total_events,
         count(*) FILTER (event_type IN ('VIEW_PRODUCT', 'SEARCH')) AS view_count,
         count(*) FILTER (event_type IN ('VIEW_PRODUCT', 'SEARCH') AND category = 'Electronics')
           AS category_views,
         count(*) FILTER (event_type = 'VIEW_PRODUCT') AS product_views,
         count(*) FILTER (event_type = 'ADD_CART') AS cart_adds,
         count(*) FILTER (event_type = 'REMOVE_CART') AS cart_removes,
         count(*) FILTER (event_type = 'PURCHASE') AS purchases,
         count(*) FILTER (event_type = 'PAYMENT_FAILED') AS failed_payments,
         max(price) FILTER (event_type = 'PURCHASE' AND NOT isnan(price)) AS max_purchase,
         min(price) FILTER (event_type = 'PURCHASE' AND isfinite(price)) AS min_order,
         max(price) FILTER (event_type = 'PURCHASE' AND isfinite(price)) AS max_order,
         list(cart_step ORDER BY step) AS cart_steps
  FROM session_steps GROUP BY user_id, session_no)
SELECT own.* EXCLUDE (view_count, category_views, cart_adds, max_purchase, cart_steps),
       own.view_count + coalesce(opening.view_count, 0) AS view_count,
       own.category_views + coalesce(opening.category_views, 0) AS category_views,
       own.cart_adds + coalesce(opening.cart_adds, 0) AS cart_adds,
       list_reduce(cart_steps, lambda cart, change: greatest(cart + change, 0),
                   coalesce(opening.open_cart, 0)) AS open_cart,
       greatest(0, own.max_purchase, opening.max_purchase) AS max_purchase,
       (sum(purchases) OVER (PARTITION BY own.user_id ORDER BY session_no)
         + coalesce(earlier.lifetime_purchases, 0))::BIGINT AS lifetime_purchases
FROM own
LEFT JOIN starting_state opening ON opening.user_id = if(session_no = 0, own.user_id, NULL)
LEFT JOIN starting_state earlier ON earlier.user_id = own.user_id
