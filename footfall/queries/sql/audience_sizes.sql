-- uses: labelled_sessions
SELECT audience, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) / (SELECT count(*) FROM labelled_sessions) AS session_share
FROM (SELECT user_id, unnest(earned) AS audience FROM labelled_sessions) GROUP BY audience
