SELECT table_name,
    coalesce(category, item_group, 'Unknown') AS product_family,
    coalesce(parent, category, item_group, 'Unknown') AS product_line,
    CASE
        WHEN parent IS NOT NULL THEN 'parent_name'
        WHEN category IS NOT NULL THEN 'item_category'
        WHEN item_group IS NOT NULL THEN 'item_group'
        ELSE 'none'
    END AS line_source,
    count(*) AS row_count, count(DISTINCT item) AS item_count
FROM (
    SELECT table_name, read_text(parent_name) AS parent, read_text(item_category) AS category,
        read_text(item_group) AS item_group, read_text(item_code) AS item
    FROM (
        SELECT 'raw_sales' AS table_name, parent_name, item_category, item_group, item_code FROM raw_sales
        UNION ALL SELECT 'raw_purchases', parent_name, item_category, itms_grp_nam, item_code FROM raw_purchases
        UNION ALL SELECT 'raw_inventory', parent_name, item_category, item_group, item_code FROM raw_inventory
        UNION ALL SELECT 'raw_products', parent_name, item_category, item_group, item_code FROM raw_products
    )
)
GROUP BY ALL
