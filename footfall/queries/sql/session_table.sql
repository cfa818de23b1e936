-- uses: sessions
SELECT user_id, session_no, closed, start_ts, end_ts, agent_type, total_events, view_count,
       category_views, cart_adds, purchases, open_cart, max_purchase, lifetime_purchases
FROM sessions
