-- uses: campaign_events, campaign_seconds
WITH measures AS (
  SELECT campaign,
         count(*) FILTER (event_type = 'PURCHASE')
           / nullif(count(*) FILTER (event_type = 'ADD_CART'), 0) AS buying,
         count(seq) / nullif(run_seconds, 0) AS traffic,
         avg(price) FILTER (event_type = 'PURCHASE' AND isfinite(price)) AS order_value,
         avg((list_contains(featured_categories, category) IS TRUE)::INT)
           FILTER (event_type IN ('VIEW_PRODUCT', 'SEARCH')) AS featured_share
  FROM campaign_seconds LEFT JOIN campaign_events USING (campaign)
  LEFT JOIN campaign_plans USING (campaign)
  GROUP BY campaign, run_seconds)
SELECT plans.campaign,
       purchase_factor, own.buying / nullif(ordinary.buying, 0) AS conversion_lift,
       session_factor, own.traffic / nullif(ordinary.traffic, 0) AS traffic_lift,
       value_factor, own.order_value / nullif(ordinary.order_value, 0) AS value_lift,
       own.featured_share
FROM campaign_plans plans
LEFT JOIN measures own ON own.campaign = plans.campaign
LEFT JOIN measures ordinary ON ordinary.campaign = 'BASELINE'
