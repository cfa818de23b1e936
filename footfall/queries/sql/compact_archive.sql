-- uses: accepted_messages
SELECT *, (count(*) OVER (PARTITION BY event_date) + 999999) // 1000000 AS date_files
FROM (
    SELECT DISTINCT topic, partition_no, offset_no, arrived_at, ts::DATE AS event_date, event_type,
           product, category, city, price, ts, user_id, company, agent_id, agent_type
    FROM accepted_messages
)
