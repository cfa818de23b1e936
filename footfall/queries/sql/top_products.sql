-- uses: usable_events
SELECT event_date, ranking,
       (row_number() OVER (
         PARTITION BY event_date, ranking ORDER BY total_events DESC, product))::INT AS place,
       product, total_events
FROM (
  SELECT ts::DATE AS event_date, if(event_type = 'PURCHASE', 'purchased', 'viewed') AS ranking,
         product, count(*) AS total_events
  FROM usable_events
  WHERE event_type IN ('VIEW_PRODUCT', 'PURCHASE') AND product IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
