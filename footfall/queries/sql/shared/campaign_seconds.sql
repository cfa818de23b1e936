-- uses: usable_events
-- Time is cut at every boundary; a campaign counts each stretch that one of its periods covers.
WITH seen AS (SELECT min(ts) AS since, max(ts) + INTERVAL 1 SECOND AS until FROM usable_events),
boundaries AS (
  SELECT unnest([start_ts, end_ts]) AS moment FROM campaign_periods
  UNION SELECT unnest([since, until]) FROM seen),
stretches AS (
  SELECT moment, epoch_us(lead(moment) OVER (ORDER BY moment)) - epoch_us(moment) AS micros
  FROM boundaries JOIN seen ON moment BETWEEN since AND until)
SELECT campaign, coalesce(sum(micros), 0) / 1e6 AS run_seconds
FROM (
  SELECT DISTINCT campaign, moment, micros FROM campaign_periods
  LEFT JOIN stretches ON start_ts <= moment AND moment < coalesce(end_ts, 'infinity'))
GROUP BY campaign
