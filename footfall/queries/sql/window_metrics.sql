-- uses: window_records
SELECT window_start, window_end, total_events, events_per_second, active_users, conversion_pct,
       kinds.text AS events_by_type, coalesce(viewed.text, '') AS top_viewed,
       coalesce(bought.text, '') AS top_purchased, coalesce(cities.text, '') AS purchases_by_city
FROM window_records
