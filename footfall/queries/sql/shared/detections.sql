-- uses: labelled_sessions
SELECT *,
       json_object('user_id', user_id, 'agent_type', agent_type,
                   'audiencias', audiences, 'timestamp', stamp)::VARCHAR AS payload,
       '[AUDIENCIA DETECTADA] Usuario ' || user_id || repeat(' ', 10 - length(user_id))
         || ' (' || coalesce(agent_type, 'null')
         || repeat(' ', 20 - length(coalesce(agent_type, 'null'))) || ') -> ' || audiences AS line
FROM labelled_sessions WHERE audiences <> ''
