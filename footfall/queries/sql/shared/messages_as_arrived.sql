-- uses: accepted_messages
SELECT *, NULL::BIGINT AS seq,
       row_number() OVER (
         PARTITION BY user_id ORDER BY arrived_at, topic, partition_no, offset_no) AS step
FROM accepted_messages
