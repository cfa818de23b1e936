-- uses: parsed_messages
SELECT * FROM parsed_messages WHERE reject_reason IS NULL
