SELECT * FROM (
  SELECT *,
         CASE WHEN json_valid(payload) AND ltrim(payload) LIKE '{%' THEN payload END::JSON AS body
  FROM result_messages)
WHERE body IS NOT NULL
