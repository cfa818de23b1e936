-- uses: windowed = arrivals_by_15_seconds, window_records
SELECT window_start, payload FROM window_records
