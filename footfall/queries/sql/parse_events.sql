-- uses: parsed_messages
SELECT topic, partition_no, offset_no, reject_reason, event_type, product, category, city, price,
       ts, user_id, company, agent_id, agent_type
FROM parsed_messages WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT topic, partition_no, offset_no, reject_reason
FROM parsed_messages WHERE reject_reason IS NOT NULL
