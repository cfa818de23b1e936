SELECT topic, partition_no, offset_no, if(topic = 'metrics-output', 'metrica', 'audiencia') AS kind,
       '{"tipo":"' || kind || '","data":' || payload || '}' AS envelope
FROM result_messages WHERE json_valid(payload)
