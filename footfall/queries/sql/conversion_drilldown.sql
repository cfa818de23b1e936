-- uses: usable_events
SELECT grouping(event_date, category, agent_type)::INT AS rolled_up,
       event_date, category, agent_type,
       count(*) FILTER (event_type = 'ADD_CART') AS cart_adds,
       count(*) FILTER (event_type = 'PURCHASE') AS purchases,
       count(*) FILTER (event_type = 'PAYMENT_FAILED') AS failed_payments,
       count(DISTINCT user_id) FILTER (event_type = 'PURCHASE') AS buyers,
       floor(coalesce(100 * purchases / nullif(cart_adds, 0), 0) * 10 + 0.5) / 10 AS conversion_pct
FROM (SELECT *, ts::DATE AS event_date FROM usable_events)
WHERE event_type IN ('ADD_CART', 'PURCHASE', 'PAYMENT_FAILED')
GROUP BY CUBE (event_date, category, agent_type) HAVING count(*) > 0
