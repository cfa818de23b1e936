-- uses: session_steps
SELECT seq, user_id, ts, event_type, session_no,
       row_number() OVER in_session AS step_no,
       list_reduce(list(cart_step) OVER in_session,
                   lambda cart, change: greatest(cart + change, 0), 0::BIGINT) AS open_cart,
       count(*) FILTER (event_type = 'PURCHASE') OVER (PARTITION BY user_id ORDER BY step)
         AS lifetime_purchases
FROM session_steps WINDOW in_session AS (PARTITION BY user_id, session_no ORDER BY step)
