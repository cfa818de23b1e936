-- uses: windowed = events_by_hour, window_records
SELECT window_start, report FROM window_records
