-- uses: labelled_sessions
WITH ended AS (
  SELECT DISTINCT campaign, user_id, session_no, earned
  FROM labelled_sessions visit JOIN campaign_periods period
    ON period.start_ts <= visit.end_ts AND visit.end_ts < coalesce(period.end_ts, 'infinity'))
SELECT campaign, audience, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) / all_sessions AS session_share
FROM (SELECT campaign, user_id, unnest(earned) AS audience FROM ended)
JOIN (SELECT campaign, count(*) AS all_sessions FROM ended GROUP BY campaign) USING (campaign)
GROUP BY campaign, audience, all_sessions
