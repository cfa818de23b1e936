-- uses: window_records
SELECT window_start, payload FROM window_records
