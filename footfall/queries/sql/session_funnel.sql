-- uses: session_steps
-- Each session is spelled out, one letter per event, and matched against the funnel's patterns.
SELECT start_date, count(*) AS sessions, count(*) FILTER (trail LIKE '%B%') AS browsed,
       count(*) FILTER (trail LIKE '%B%A%') AS carted,
       count(*) FILTER (trail LIKE '%B%A%P%' OR trail LIKE '%B%A%F%') AS attempted,
       count(*) FILTER (trail LIKE '%B%A%P%') AS purchased
FROM (
  SELECT min(ts)::DATE AS start_date,
         string_agg(CASE event_type
           WHEN 'VIEW_PRODUCT' THEN 'B' WHEN 'SEARCH' THEN 'B' WHEN 'ADD_CART' THEN 'A'
           WHEN 'PURCHASE' THEN 'P' WHEN 'PAYMENT_FAILED' THEN 'F' END, '' ORDER BY step) AS trail
  FROM session_steps GROUP BY user_id, session_no)
GROUP BY start_date
