-- uses: sessions
SELECT user_id, if(closed, 0, view_count) AS view_count,
       if(closed, 0, category_views) AS category_views, if(closed, 0, cart_adds) AS cart_adds,
       if(closed, 0, open_cart) AS open_cart, if(closed, 0, max_purchase) AS max_purchase,
       lifetime_purchases, agent_type
FROM sessions QUALIFY session_no = max(session_no) OVER (PARTITION BY user_id)
