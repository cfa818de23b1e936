-- uses: starting_state = user_state, steps = messages_as_arrived, detections
SELECT user_id, session_no, agent_type, end_ts AS ts, audiences FROM detections
