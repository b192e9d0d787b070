-- Every cell of the six exports.
SELECT 'raw_sales' AS table_name, *
FROM (SELECT * EXCLUDE (load_date) FROM raw_sales) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'raw_purchases', *
FROM (SELECT * EXCLUDE (load_date) FROM raw_purchases) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'raw_inventory', *
FROM (SELECT * EXCLUDE (load_date) FROM raw_inventory) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'raw_products', *
FROM (SELECT * EXCLUDE (src_order) FROM raw_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'raw_ar', * FROM raw_ar UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'raw_ap', * FROM raw_ap UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
