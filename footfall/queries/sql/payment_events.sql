SELECT seq, user_id, ts, product, city, price, event_type = 'PURCHASE' AS succeeded
FROM shop_events WHERE event_type IN ('PURCHASE', 'PAYMENT_FAILED')
