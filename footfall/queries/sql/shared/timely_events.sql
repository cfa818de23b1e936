SELECT * FROM shop_events
WHERE user_id IS NOT NULL AND event_type IS NOT NULL
  AND ts BETWEEN arrived_at - INTERVAL 10 MINUTE AND arrived_at + INTERVAL 10 MINUTE
