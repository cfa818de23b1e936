-- Prices from 0.001 up to 10 million in size are covered; others are printed with an exponent.
SELECT seq,
       format('Evento{{event=''{}'', product=''{}'', category=''{}'', city=''{}'', price={}, '
                || 'user_id=''{}'', agent_type=''{}'', timestamp=''{}''}}',
              coalesce(event_type, 'null'), coalesce(product, 'null'), coalesce(category, 'null'),
              coalesce(city, 'null'), if(isnan(price), 'NaN', coalesce(price::VARCHAR, 'null')),
              coalesce(user_id, 'null'), coalesce(agent_type, 'null'),
              coalesce(strftime(ts, '%Y-%m-%dT%H:%M:%S'), 'null')) AS line
FROM shop_events
