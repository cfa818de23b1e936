-- uses: starting_state = clean_saved_state, detections
SELECT end_seq AS seq, user_id, agent_type, end_ts AS ts, audiences, lifetime_purchases
FROM detections
