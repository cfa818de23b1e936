-- uses: windowed = events_by_hour, window_entries
SELECT * FROM window_entries
