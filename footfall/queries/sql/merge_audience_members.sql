-- uses: result_objects
WITH sightings AS (
  SELECT body ->> 'user_id' AS user_id, try_cast(body ->> 'timestamp' AS TIMESTAMP) AS ts,
         unnest(string_split(body ->> 'audiencias', ' | ')) AS audience
  FROM result_objects
  WHERE topic = 'audience-output'
    AND json_type(body, 'user_id') = 'VARCHAR' AND json_type(body, 'audiencias') = 'VARCHAR'
    AND regexp_full_match(body ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?'))
SELECT user_id, audience, min(ts) AS first_seen, max(ts) AS last_seen,
       count(DISTINCT ts) AS detections
FROM sightings WHERE audience <> '' AND ts IS NOT NULL GROUP BY ALL
