-- uses: delivered_headers
SELECT file_id, export_files.dataset, names,
    CASE
        WHEN export_files.dataset IN ('sales', 'purchases', 'inventory', 'products', 'ar', 'ap') IS NOT TRUE
            THEN 'unknown_dataset'
        WHEN names IS NULL THEN 'empty'
        WHEN list_unique(names) < len(names) THEN 'duplicate_column'
        WHEN NOT list_has_all(names, CASE export_files.dataset
            WHEN 'sales' THEN ['quantity', 'total_idr', 'moving_avg_cost']
            WHEN 'purchases' THEN ['doc_date', 'expected_deliv_date', 'actual_deliv_date']
            WHEN 'inventory' THEN ['on_hand_qty', 'map_cost']
            WHEN 'products' THEN []
            ELSE ['days_overdue', 'outstanding']
        END) THEN 'missing_column'
        ELSE 'loaded'
    END AS status
FROM export_files LEFT JOIN delivered_headers USING (file_id)
