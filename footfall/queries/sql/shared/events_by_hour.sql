-- uses: usable_events
SELECT *, 3600 AS seconds, date_trunc('hour', ts) AS window_start FROM usable_events
