SELECT seq, user_id, ts, product, category FROM shop_events
WHERE event_type = 'VIEW_PRODUCT' AND product IS NOT NULL
