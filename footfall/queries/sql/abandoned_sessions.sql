-- uses: sessions
SELECT user_id, session_no, end_ts, cart_adds, cart_removes, failed_payments
FROM sessions WHERE closed AND cart_adds > 0 AND purchases = 0
