-- uses: usable_events
WITH lags AS (
  SELECT event_type, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS seconds,
         count(*) OVER (PARTITION BY event_type ORDER BY seconds) AS reached,
         count(*) OVER (PARTITION BY event_type) AS total
  FROM usable_events)
SELECT event_type, count(*) AS total_events, count(*) FILTER (seconds < 0) AS early_events,
       count(*) FILTER (seconds > 600) AS late_events,
       min(seconds) FILTER (100 * reached >= 50 * total) AS lag_p50,
       min(seconds) FILTER (100 * reached >= 99 * total) AS lag_p99,
       max(seconds) AS lag_max
FROM lags GROUP BY event_type
