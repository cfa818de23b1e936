WITH RECURSIVE usage AS (
  SELECT DISTINCT user_id, agent_id FROM shop_events WHERE user_id IS NOT NULL),
links AS (
  SELECT DISTINCT one.user_id, other.user_id AS neighbour
  FROM usage one JOIN usage other USING (agent_id)),
reaches(user_id, origin) AS (
  SELECT user_id, user_id FROM usage
  UNION
  SELECT neighbour, origin FROM reaches JOIN links USING (user_id) WHERE origin < neighbour),
members AS (SELECT user_id, min(origin) AS cluster_id FROM reaches GROUP BY user_id)
SELECT * FROM members JOIN (
  SELECT cluster_id, count(DISTINCT user_id) AS cluster_users,
         count(DISTINCT agent_id) AS cluster_agents
  FROM members JOIN usage USING (user_id) GROUP BY cluster_id) USING (cluster_id)
