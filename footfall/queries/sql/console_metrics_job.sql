-- uses: windowed = arrivals_by_30_seconds, window_records
SELECT window_start, report FROM window_records
