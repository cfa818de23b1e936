SELECT topic, partition_no, offset_no, arrived_at, payload, false AS in_payment_feed
FROM user_messages
UNION ALL
SELECT topic, partition_no, offset_no, arrived_at, payload, true FROM payment_messages
