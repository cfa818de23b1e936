-- uses: labelled_sessions
SELECT unnest(earned) AS audience, user_id, agent_type, end_ts AS detected_ts
FROM (FROM labelled_sessions QUALIFY session_no = max(session_no) OVER (PARTITION BY user_id))
