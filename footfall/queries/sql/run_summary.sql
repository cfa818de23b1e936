-- uses: usable_events
WITH bought AS (FROM usable_events WHERE event_type = 'PURCHASE'),
products AS (
  SELECT product, count(*) AS n FROM bought WHERE product IS NOT NULL
  GROUP BY product ORDER BY n DESC, product LIMIT 5),
cities AS (SELECT city, count(*) AS n FROM bought WHERE city IS NOT NULL GROUP BY city)
SELECT count(*) AS total_events, count(DISTINCT user_id) AS active_users,
       min(ts) AS first_ts, max(ts) AS last_ts,
       floor(coalesce(100 * count(*) FILTER (event_type = 'PURCHASE')
         / nullif(count(*) FILTER (event_type = 'ADD_CART'), 0), 0) * 10 + 0.5) / 10
         AS conversion_pct,
       (SELECT coalesce(string_agg(product || '=' || n, ', ' ORDER BY n DESC, product), '')
        FROM products) AS top_purchased,
       (SELECT coalesce(string_agg(city || '=' || n, ', ' ORDER BY city), '')
        FROM cities) AS purchases_by_city
FROM usable_events
