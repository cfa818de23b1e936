-- uses: sessions
SELECT *,
       list_filter([
         if(cart_adds > 0 AND open_cart > 0, 'ALTA_INTENCION_COMPRA / ABANDONO_CARRITO', NULL),
         if(lifetime_purchases >= 3, 'CLIENTE_FRECUENTE', NULL),
         if(max_purchase > 1500, 'CLIENTE_PREMIUM', NULL),
         if(view_count > 0 AND 5 * category_views >= 3 * view_count, 'INTERESADO_TECNOLOGIA', NULL),
         if(view_count >= 5 AND cart_adds = 0, 'RIESGO_ABANDONO', NULL)
       ], lambda label: label IS NOT NULL) AS earned,
       coalesce(array_to_string(earned, ' | '), '') AS audiences
FROM sessions WHERE closed
