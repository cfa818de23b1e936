-- uses: accepted_messages
WITH timely AS (
  FROM accepted_messages
  WHERE ts BETWEEN arrived_at - INTERVAL 10 MINUTE AND arrived_at + INTERVAL 10 MINUTE)
SELECT topic, partition_no, offset_no, user_id, ts, product FROM timely added
WHERE event_type = 'ADD_CART' AND NOT EXISTS (
  FROM timely bought
  WHERE bought.event_type = 'PURCHASE' AND bought.user_id = added.user_id
    AND bought.ts BETWEEN added.ts AND added.ts + INTERVAL 30 MINUTE)
