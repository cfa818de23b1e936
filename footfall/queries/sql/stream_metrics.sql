-- uses: usable_events = timely_events, window_metrics
SELECT * FROM window_metrics
