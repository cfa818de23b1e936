-- uses: usable_events
SELECT ts::DATE::TIMESTAMP AS window_start, user_id, count(*) AS purchases,
       list(ts ORDER BY ts)[3] AS qualified_ts
FROM usable_events WHERE event_type = 'PURCHASE'
GROUP BY window_start, user_id HAVING count(*) >= 3
