-- uses: timely_events
SELECT DISTINCT * EXCLUDE (seq, arrived_at) FROM timely_events
