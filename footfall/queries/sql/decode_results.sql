-- uses: result_objects
SELECT DISTINCT topic, partition_no, offset_no, body ->> 'timestamp' AS stamp,
       try_cast(body ->> 'eventosTotales' AS BIGINT) AS total_events,
       try_cast(body ->> 'eventosPorSegundo' AS DOUBLE) AS events_per_second,
       try_cast(body ->> 'usuariosActivos' AS BIGINT) AS active_users,
       try_cast(body ->> 'conversion' AS DOUBLE) AS conversion_pct,
       coalesce(try_cast(body ->> '$.eventosPorTipo.ADD_CART' AS BIGINT), 0) AS cart_adds,
       coalesce(try_cast(body ->> '$.eventosPorTipo.PURCHASE' AS BIGINT), 0) AS purchases,
       coalesce(try_cast(body ->> '$.eventosPorTipo.PAYMENT_FAILED' AS BIGINT), 0)
         AS failed_payments
FROM result_objects WHERE topic = 'metrics-output'
UNION ALL BY NAME
SELECT DISTINCT topic, partition_no, offset_no, body ->> 'timestamp' AS stamp,
       body ->> 'user_id' AS user_id, body ->> 'agent_type' AS agent_type,
       body ->> 'audiencias' AS audiences
FROM result_objects WHERE topic = 'audience-output'
