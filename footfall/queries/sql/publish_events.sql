WITH encoded AS (
  SELECT *,
         json_object('event', event_type, 'product', product, 'category', category,
                     'city', city)::VARCHAR AS head,
         json_object('timestamp', strftime(ts, '%Y-%m-%dT%H:%M:%S'), 'user_id', user_id,
                     'company', company, 'agent_id', agent_id,
                     'agent_type', agent_type)::VARCHAR AS tail
  FROM shop_events)
SELECT seq,
       if(event_type IN ('PURCHASE', 'PAYMENT_FAILED'), 'purchase-events', 'user-events') AS topic,
       head[:-2] || if(isfinite(price), ',"price":' || price, '') || ',' || tail[2:] AS payload
FROM encoded
