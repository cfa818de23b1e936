-- uses: usable_events
SELECT DISTINCT campaign, usable_events.*
FROM usable_events JOIN campaign_periods ON start_ts <= ts AND ts < coalesce(end_ts, 'infinity')
