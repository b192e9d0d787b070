-- uses: full_refresh_run
SELECT 1::BIGINT AS sheet_order, 'Executive_Summary' AS sheet_name, 10 AS row_count, 3 AS column_count
UNION ALL
SELECT sheet_order, sheet_name, row_count, column_count
FROM full_refresh_run
JOIN (
    VALUES
        (2, 'Sales_Monthly', 'monthly_sales_summary'),
        (3, 'Product_Line_Performance', 'product_line_performance'),
        (4, 'Forecast_Results', 'forecast_results'),
        (5, 'Inventory_Summary', 'monthly_inventory_summary'),
        (6, 'AR_Aging', 'ar_aging_summary'),
        (7, 'AP_Aging', 'ap_aging_summary'),
        (8, 'Working_Capital_KPIs', 'working_capital_kpis'),
        (9, 'Data_Quality_Checks', 'data_quality_report')
) AS sheets (sheet_order, sheet_name, table_name) USING (table_name)
