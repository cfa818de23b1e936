-- uses: result_objects
SELECT (row_number() OVER (ORDER BY arrived_at DESC, partition_no DESC, offset_no DESC))::INT
         AS place,
       arrived_at, body ->> 'user_id' AS user_id, body ->> 'agent_type' AS agent_type,
       body ->> 'audiencias' AS audiences
FROM result_objects WHERE topic = 'audience-output' QUALIFY place <= 30
