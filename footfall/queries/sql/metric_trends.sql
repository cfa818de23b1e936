-- uses: window_figures
SELECT window_start, total_events, conversion_pct,
       total_events - lag(total_events) OVER (ORDER BY window_start) AS events_change,
       conversion_pct - lag(conversion_pct) OVER (ORDER BY window_start) AS conversion_change,
       avg(total_events) OVER moving AS events_mean,
       avg(conversion_pct) OVER moving AS conversion_mean
FROM window_figures
WINDOW moving AS (ORDER BY window_start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
