-- uses: campaign_events, campaign_seconds
SELECT campaign, count(seq) AS total_events, count(DISTINCT user_id) AS active_users, run_seconds,
       coalesce(count(seq) / nullif(run_seconds, 0), 0) AS events_per_second,
       floor(coalesce(100 * count(*) FILTER (event_type = 'PURCHASE')
         / nullif(count(*) FILTER (event_type = 'ADD_CART'), 0), 0) * 10 + 0.5) / 10
         AS conversion_pct
FROM campaign_seconds LEFT JOIN campaign_events USING (campaign)
GROUP BY campaign, run_seconds
