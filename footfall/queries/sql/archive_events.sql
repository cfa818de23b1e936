-- uses: accepted_messages
SELECT ts::DATE AS event_date, topic, count(DISTINCT (partition_no, offset_no)) AS total_events,
       count(DISTINCT user_id) AS active_users, min(ts) AS first_ts, max(ts) AS last_ts
FROM accepted_messages GROUP BY ALL
