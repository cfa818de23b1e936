-- uses: window_figures, window_entries
-- Each list comes as text and as the members of a JSON object.
WITH placed AS (
  SELECT *, row_number() OVER (
    PARTITION BY window_start, breakdown
    ORDER BY if(breakdown LIKE '%product', total_events, 0) DESC, entry) AS place
  FROM window_entries QUALIFY place <= 5 OR breakdown NOT LIKE '%product'),
lists AS (
  SELECT window_start, breakdown,
         {'text': string_agg(entry || '=' || total_events, ', ' ORDER BY place),
          'members': string_agg(to_json(entry) || ':' || total_events, ',' ORDER BY place)} AS forms
  FROM placed GROUP BY window_start, breakdown),
records AS (
  SELECT * FROM window_figures JOIN (
    SELECT window_start,
           any_value(forms) FILTER (breakdown = 'events_by_type') AS kinds,
           any_value(forms) FILTER (breakdown = 'views_by_product') AS viewed,
           any_value(forms) FILTER (breakdown = 'purchases_by_product') AS bought,
           any_value(forms) FILTER (breakdown = 'purchases_by_city') AS cities
    FROM lists GROUP BY window_start) USING (window_start))
SELECT *,
       concat('{"timestamp":"', strftime(window_end, '%Y-%m-%dT%H:%M:%S'),
              '","eventosTotales":', total_events, ',"eventosPorSegundo":', events_per_second,
              ',"usuariosActivos":', active_users, ',"eventosPorTipo":{', kinds.members,
              '},"conversion":', conversion_pct, ',"topProductosVistos":{', viewed.members,
              '},"topProductosComprados":{', bought.members,
              '},"comprasPorCiudad":{', cities.members, '}}') AS payload,
       concat_ws(chr(10), '',
         concat('================ METRICAS (ultimos ', seconds, 's) ================'),
         concat('Eventos totales: ', total_events, '  (',
                round((1000 * total_events // seconds) * 0.001, 2), ' eventos/seg)'),
         concat('Usuarios activos (distintos): ', active_users),
         concat('Eventos por tipo: {', kinds.text, '}'),
         concat('Conversion (PURCHASE / ADD_CART): ',
                round(coalesce(10000 * purchases // nullif(cart_adds, 0), 0) * 0.01, 1), '%'),
         concat('Top productos vistos: [', viewed.text, ']'),
         concat('Top productos comprados: [', bought.text, ']'),
         concat('Compras por ciudad: {', cities.text, '}'),
         repeat('=', 58), '') AS report
FROM records
