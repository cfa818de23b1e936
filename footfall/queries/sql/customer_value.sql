-- uses: usable_events
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase_ts) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT user_id, max(ts) AS last_purchase_ts, count(*) AS purchases,
           sum(if(price > 0 AND price < 1e9, floor(price * 100 + 0.5), 0)::BIGINT)::BIGINT AS spend_cents
    FROM usable_events WHERE event_type = 'PURCHASE' GROUP BY user_id
)
