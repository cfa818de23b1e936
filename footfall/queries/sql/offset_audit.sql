WITH delivered AS (
  SELECT *, offset_no - lag(offset_no) OVER (
    PARTITION BY topic, partition_no ORDER BY offset_no) AS jump
  FROM (FROM user_messages UNION ALL FROM payment_messages UNION ALL FROM result_messages))
SELECT topic, partition_no, count(*) AS deliveries, count(*) FILTER (jump = 0) AS redeliveries,
       min(offset_no) AS first_offset, max(offset_no) + 1 AS next_offset,
       sum(greatest(jump - 1, 0))::BIGINT AS missing_offsets, count(*) FILTER (jump > 1) AS gaps,
       max(arrived_at) AS last_arrival
FROM delivered GROUP BY ALL
