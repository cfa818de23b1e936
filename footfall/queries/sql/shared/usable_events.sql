SELECT * FROM shop_events
WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
