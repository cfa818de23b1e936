-- uses: usable_events
SELECT *, 15 AS seconds, time_bucket(INTERVAL 15 SECOND, ts) AS window_start FROM usable_events
