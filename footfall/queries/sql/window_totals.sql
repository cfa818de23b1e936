-- uses: windowed = events_by_hour, window_figures
SELECT * EXCLUDE (seconds, window_end) FROM window_figures
