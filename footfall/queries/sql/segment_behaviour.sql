-- uses: sessions
SELECT agent_type, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) / users AS sessions_per_user, avg(view_count) AS views_per_session,
       sum(cart_adds) / nullif(sum(view_count), 0) AS adds_per_view,
       avg((purchases > 0)::INT) AS buying_share,
       min(min_order) AS min_order, max(max_order) AS max_order
FROM sessions WHERE closed GROUP BY agent_type
