-- uses: accepted_messages
SELECT *, 15 AS seconds, time_bucket(INTERVAL 15 SECOND, arrived_at) AS window_start
FROM accepted_messages
