-- uses: detections
-- The standard labels happen to sort in rule order.
WITH members AS (
  SELECT audience, list(DISTINCT user_id) AS users
  FROM (SELECT user_id, unnest(earned) AS audience FROM detections) GROUP BY audience)
SELECT a.audience AS audience_a, b.audience AS audience_b,
       len(a.users) AS users_a, len(b.users) AS users_b,
       len(list_intersect(a.users, b.users)) AS users_both,
       users_both / (users_a + users_b - users_both) AS jaccard
FROM members a JOIN members b ON a.audience < b.audience
