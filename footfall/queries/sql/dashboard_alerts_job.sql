-- uses: result_objects
WITH figures AS (
  SELECT partition_no, offset_no, arrived_at,
         coalesce(try_cast(body ->> 'conversion' AS DOUBLE), 0) AS conversion_pct,
         coalesce(try_cast(body ->> '$.eventosPorTipo.ADD_CART' AS BIGINT), 0) AS cart_adds,
         coalesce(try_cast(body ->> '$.eventosPorTipo.PURCHASE' AS BIGINT), 0) AS purchases,
         coalesce(try_cast(body ->> '$.eventosPorTipo.PAYMENT_FAILED' AS BIGINT), 0) AS failed
  FROM result_objects WHERE topic = 'metrics-output')
SELECT partition_no, offset_no, arrived_at, 'low_conversion' AS alert,
       format('Conversión baja: {}% de los carritos terminan en compra.',
              regexp_replace(conversion_pct::VARCHAR, '\.0$', '')) AS message
FROM figures WHERE conversion_pct < 20 AND cart_adds > 0
UNION ALL
SELECT partition_no, offset_no, arrived_at, 'payment_failures',
       format('Alta tasa de pagos rechazados: {} fallidos vs {} exitosos.', failed, purchases)
FROM figures WHERE failed > 0 AND 10 * failed >= 3 * purchases
