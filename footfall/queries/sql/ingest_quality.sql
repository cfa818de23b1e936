-- uses: parsed_messages
SELECT topic, arrived_at::DATE AS arrival_date, count(*) AS messages,
       count(*) FILTER (reject_reason IS NULL) AS accepted,
       count(*) FILTER (reject_reason = 'malformed') AS malformed,
       count(*) FILTER (reject_reason = 'unknown_field') AS unknown_field,
       count(*) FILTER (reject_reason = 'missing_field') AS missing_field,
       count(*) FILTER (reject_reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (reject_reason IS NULL
         AND (event_type IN ('PURCHASE', 'PAYMENT_FAILED')) <> in_payment_feed) AS misrouted,
       count(*) FILTER (reject_reason IS NULL AND event_type NOT IN (
         'LOGIN', 'SEARCH', 'VIEW_PRODUCT', 'ADD_CART', 'REMOVE_CART', 'PURCHASE',
         'PAYMENT_FAILED', 'LOGOUT')) AS unknown_types
FROM parsed_messages GROUP BY ALL
