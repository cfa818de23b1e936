-- uses: session_steps
SELECT earlier.event_type AS from_type, later.event_type AS to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.event_type) AS probability,
       avg(epoch(later.ts - earlier.ts)) AS mean_seconds
FROM session_steps earlier JOIN session_steps later
  ON later.user_id = earlier.user_id AND later.session_no = earlier.session_no
  AND later.step = earlier.step + 1
GROUP BY earlier.event_type, later.event_type
