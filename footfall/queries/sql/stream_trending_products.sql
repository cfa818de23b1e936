-- uses: timely_events
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product))::INT
         AS place,
       product, count(*) AS product_views
FROM (
  SELECT product,
         time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
  FROM timely_events WHERE event_type = 'VIEW_PRODUCT' AND product IS NOT NULL)
GROUP BY window_start, product QUALIFY place <= 5
