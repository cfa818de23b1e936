-- uses: dashboard_metrics_feed, dashboard_audience_feed
SELECT 'metrics-output' AS topic, payload FROM dashboard_metrics_feed
UNION ALL SELECT 'audience-output', payload FROM dashboard_audience_feed
