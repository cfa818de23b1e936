SELECT seq, user_id, agent_type, event_type, ts FROM shop_events
WHERE hour(ts) IN (22, 23, 0, 1, 2, 3, 4)
