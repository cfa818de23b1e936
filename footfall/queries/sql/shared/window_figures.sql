-- uses: windowed
SELECT window_start, seconds, window_start + to_seconds(seconds) AS window_end,
       count(*) AS total_events,
       count(DISTINCT user_id) AS active_users,
       count(*) FILTER (event_type = 'ADD_CART') AS cart_adds,
       count(*) FILTER (event_type = 'PURCHASE') AS purchases,
       count(*) FILTER (event_type = 'PAYMENT_FAILED') AS failed_payments,
       floor(total_events / seconds * 100 + 0.5) / 100 AS events_per_second,
       floor(coalesce(100 * purchases / nullif(cart_adds, 0), 0) * 10 + 0.5) / 10 AS conversion_pct
FROM windowed GROUP BY window_start, seconds
