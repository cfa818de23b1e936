-- uses: labelled_sessions
WITH followed AS (
  SELECT unnest(if(audiences = '', ['NONE'], earned)) AS audience,
         visit.ts <= end_ts + INTERVAL 24 HOUR AS came_back,
         purchase.ts <= end_ts + INTERVAL 24 HOUR AS bought
  FROM labelled_sessions ended
  ASOF LEFT JOIN steps visit ON visit.user_id = ended.user_id AND end_step < visit.step
  ASOF LEFT JOIN (FROM steps WHERE event_type = 'PURCHASE') purchase
    ON purchase.user_id = ended.user_id AND end_step < purchase.step)
SELECT audience, count(*) AS sessions, count(*) FILTER (came_back) AS returned,
       count(*) FILTER (bought) AS converted, converted / count(*) AS converted_share
FROM followed GROUP BY audience
