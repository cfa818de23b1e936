-- uses: result_objects
WITH newest AS (
  SELECT body FROM result_objects WHERE topic = 'metrics-output'
  ORDER BY arrived_at DESC, partition_no DESC, offset_no DESC LIMIT 1),
headlines AS (
  SELECT body, unnest([1, 2, 3, 4]) AS place,
         unnest(['eventosTotales', 'eventosPorSegundo', 'usuariosActivos', 'conversion']) AS entry
  FROM newest),
panels AS (
  SELECT body, unnest(['eventosPorTipo', 'comprasPorCiudad', 'topProductosVistos',
                       'topProductosComprados']) AS panel
  FROM newest)
SELECT 'kpi' AS panel, place, entry,
       coalesce(try_cast(body ->> entry AS DOUBLE), if(entry = 'conversion', 0, NULL)) AS amount
FROM headlines
UNION ALL
SELECT panel, generate_subscripts(json_keys(body, panel), 1)::INT, unnest(json_keys(body, panel)),
       try_cast(unnest(json_extract_string(json_extract(body, panel), '$.*')) AS DOUBLE)
FROM panels
