-- uses: usable_events
SELECT user_id, count(*) AS product_views,
       count(*) FILTER (category = 'Electronics') AS category_views,
       category_views / product_views AS category_share
FROM usable_events WHERE event_type = 'VIEW_PRODUCT'
GROUP BY user_id HAVING 5 * category_views >= 3 * product_views
