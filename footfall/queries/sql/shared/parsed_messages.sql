WITH raw AS (
  SELECT *, false AS in_payment_feed FROM user_messages
  UNION ALL SELECT *, true FROM payment_messages),
objects AS (
  SELECT *,
         CASE WHEN json_valid(payload) AND ltrim(payload) LIKE '{%' THEN payload END::JSON AS body
  FROM raw),
fields AS (
  SELECT *,
         body ->> 'event' AS event_type, body ->> 'product' AS product,
         body ->> 'category' AS category, body ->> 'city' AS city,
         try_cast(body ->> 'price' AS DOUBLE) AS price, body ->> 'timestamp' AS stamp,
         CASE WHEN regexp_full_match(
             stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,9})?)?')
           THEN try_cast(if(length(stamp) = 16, stamp || ':00', left(stamp, 26)) AS TIMESTAMP)
         END AS ts,
         body ->> 'user_id' AS user_id, body ->> 'company' AS company,
         body ->> 'agent_id' AS agent_id, body ->> 'agent_type' AS agent_type
  FROM objects)
SELECT * EXCLUDE (body, payload),
       CASE
         WHEN body IS NULL OR list_has_any(json_type(body, '$.*'), ['OBJECT', 'ARRAY'])
           OR (price IS NULL AND (body ->> 'price') IS NOT NULL) THEN 'malformed'
         WHEN NOT list_has_all(['event', 'product', 'category', 'city', 'price', 'timestamp',
                                'user_id', 'company', 'agent_id', 'agent_type'], json_keys(body))
           THEN 'unknown_field'
         WHEN event_type IS NULL OR user_id IS NULL OR (event_type = 'PURCHASE' AND city IS NULL)
           THEN 'missing_field'
         WHEN ts IS NULL THEN 'bad_timestamp'
       END AS reject_reason
FROM fields
