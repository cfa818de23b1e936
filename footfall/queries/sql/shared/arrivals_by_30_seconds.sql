-- uses: accepted_messages
SELECT *, 30 AS seconds, time_bucket(INTERVAL 30 SECOND, arrived_at) AS window_start
FROM accepted_messages
