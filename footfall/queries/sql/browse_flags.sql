SELECT seq, (event_type IN ('VIEW_PRODUCT', 'SEARCH')) IS TRUE AS is_browse,
       (is_browse AND category = 'Electronics') IS TRUE AS in_category
FROM shop_events
