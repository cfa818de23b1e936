-- uses: sessions
SELECT user_id, session_no, product_views, start_ts, end_ts AS last_ts
FROM sessions WHERE NOT closed AND product_views >= 5 AND cart_adds = 0
