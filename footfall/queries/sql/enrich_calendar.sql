SELECT seq, user_id, event_type, ts, ts::DATE AS event_date, hour(ts)::INT AS event_hour,
       (isodow(ts) - 1)::INT AS weekday_no, isodow(ts) IN (6, 7) AS is_weekend
FROM shop_events
