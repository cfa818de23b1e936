-- uses: detections
SELECT end_seq AS seq, user_id, agent_type, end_ts AS ts, audiences FROM detections
