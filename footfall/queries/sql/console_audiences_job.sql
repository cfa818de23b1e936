-- uses: steps = messages_as_arrived, detections
SELECT user_id, session_no, line FROM detections
