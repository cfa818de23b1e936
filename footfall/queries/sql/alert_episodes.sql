-- uses: window_alerts
SELECT alert, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 15 SECOND AS episode_end, count(*) AS window_count,
       sum(cart_adds)::BIGINT AS cart_adds, sum(purchases)::BIGINT AS purchases,
       sum(failed_payments)::BIGINT AS failed_payments
FROM (
  SELECT *, epoch(window_start)
    - 15 * row_number() OVER (PARTITION BY alert ORDER BY window_start) AS run
  FROM window_alerts)
GROUP BY alert, run
