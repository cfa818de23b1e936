SELECT product,
       CASE WHEN base_price IS NULL THEN 'unlisted' WHEN count(seq) = 0 THEN 'unseen'
            ELSE 'listed' END AS status,
       count(seq) AS total_events,
       if(base_price IS NULL, NULL,
          count(seq) FILTER (seen.category IS DISTINCT FROM listed.category)) AS wrong_category,
       if(base_price IS NULL, NULL, count(seq) FILTER ((isfinite(price)
          AND price BETWEEN base_price * 0.95 AND base_price * 1.08) IS NOT TRUE)) AS off_price
FROM (
  FROM shop_events WHERE product IS NOT NULL
    AND event_type IN ('SEARCH', 'VIEW_PRODUCT', 'ADD_CART', 'REMOVE_CART')) seen
FULL JOIN product_catalog listed USING (product)
GROUP BY product, base_price
