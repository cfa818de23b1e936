SELECT seq, user_id, ts, product, city, price FROM shop_events WHERE event_type = 'PURCHASE'
