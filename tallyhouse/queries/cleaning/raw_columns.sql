-- The columns of the six exports and what their cells should hold.
SELECT table_name, column_name,
    CASE
        WHEN column_name IN (
            'quantity', 'price_usd', 'total_usd', 'price_idr', 'total_idr', 'moving_avg_cost', 'po_number',
            'doc_price', 'doc_rate', 'exc_rate', 'on_hand_qty', 'map_cost', 'trans_value', 'avg_cost',
            'extra_days', 'days_overdue', 'doc_total', 'paid_to_date', 'oustanding'
        ) THEN 'number'
        WHEN column_name LIKE '%date%' THEN 'date'
        ELSE 'text'
    END AS kind
FROM (
    SELECT 'raw_sales' AS table_name, column_name FROM (DESCRIBE raw_sales)
    UNION ALL SELECT 'raw_purchases', column_name FROM (DESCRIBE raw_purchases)
    UNION ALL SELECT 'raw_inventory', column_name FROM (DESCRIBE raw_inventory)
    UNION ALL SELECT 'raw_products', column_name FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'raw_ar', column_name FROM (DESCRIBE raw_ar)
    UNION ALL SELECT 'raw_ap', column_name FROM (DESCRIBE raw_ap)
)
WHERE column_name NOT IN ('load_date', 'src_order')
