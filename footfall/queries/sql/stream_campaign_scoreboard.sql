-- uses: accepted_messages
WITH counted AS (
  SELECT DISTINCT campaign, delivery, category, event_type
  FROM (SELECT *, row_number() OVER () AS delivery FROM accepted_messages)
  JOIN campaign_periods ON start_ts <= ts AND ts < coalesce(end_ts, 'infinity')
  WHERE event_type IN ('VIEW_PRODUCT', 'ADD_CART', 'PURCHASE', 'PAYMENT_FAILED'))
SELECT campaign, category, count(*) FILTER (event_type = 'VIEW_PRODUCT') AS product_views,
       count(*) FILTER (event_type = 'ADD_CART') AS cart_adds,
       count(*) FILTER (event_type = 'PURCHASE') AS purchases,
       count(*) FILTER (event_type = 'PAYMENT_FAILED') AS failed_payments,
       floor(coalesce(100 * purchases / nullif(cart_adds, 0), 0) * 10 + 0.5) / 10 AS conversion_pct
FROM counted GROUP BY campaign, category
