-- uses: usable_events
SELECT *, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS stamp,
       row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, seq) AS step
FROM usable_events
