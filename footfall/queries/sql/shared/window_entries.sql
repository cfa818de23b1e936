-- uses: windowed
SELECT window_start, breakdown, entry, count(*) AS total_events
FROM (
  SELECT window_start, 'events_by_type' AS breakdown, event_type AS entry FROM windowed
  UNION ALL
  SELECT window_start, 'views_by_product', product FROM windowed WHERE event_type = 'VIEW_PRODUCT'
  UNION ALL
  SELECT window_start, 'purchases_by_product', product FROM windowed WHERE event_type = 'PURCHASE'
  UNION ALL
  SELECT window_start, 'purchases_by_city', city FROM windowed WHERE event_type = 'PURCHASE')
WHERE entry IS NOT NULL GROUP BY ALL
