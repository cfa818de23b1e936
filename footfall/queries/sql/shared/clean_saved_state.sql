SELECT user_id, agent_type,
       greatest(view_count, 0) AS view_count,
       greatest(category_views, 0) AS category_views,
       greatest(cart_adds, 0) AS cart_adds,
       greatest(open_cart, 0) AS open_cart,
       if(isnan(max_purchase), 0, greatest(max_purchase, 0)) AS max_purchase,
       greatest(lifetime_purchases, 0) AS lifetime_purchases
FROM saved_user_state
