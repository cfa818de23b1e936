-- uses: labelled_sessions
WITH runs AS (
  SELECT *,
         session_no - row_number() OVER (PARTITION BY user_id, audience ORDER BY session_no) AS run
  FROM (SELECT user_id, session_no, end_ts, unnest(earned) AS audience FROM labelled_sessions)),
spells AS (
  SELECT user_id, audience, min(session_no) AS first_session_no, count(*) AS sessions,
         min(end_ts) AS entered_ts
  FROM runs GROUP BY user_id, audience, run)
SELECT spells.*, later.end_ts AS left_ts
FROM spells LEFT JOIN labelled_sessions later
  ON later.user_id = spells.user_id AND later.session_no = first_session_no + spells.sessions
