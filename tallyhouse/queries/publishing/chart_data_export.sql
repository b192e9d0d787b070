-- uses: monthly_revenue_trend, top_product_lines, top_inventory_lines, aging_bucket_totals, working_capital_days
SELECT 'monthly_sales_trend' AS chart, month::VARCHAR AS label,
    row_number() OVER (ORDER BY month) AS point_order, revenue_idr AS value
FROM monthly_revenue_trend
UNION ALL SELECT 'top_product_lines_revenue', product_line, place, revenue_idr FROM top_product_lines
UNION ALL SELECT 'inventory_value_by_product_line', product_line, place, inventory_value_idr FROM top_inventory_lines
UNION ALL SELECT lower(ledger) || '_aging_buckets', aging_bucket,
    row_number() OVER (PARTITION BY ledger ORDER BY bucket_order, aging_bucket), outstanding
FROM aging_bucket_totals
UNION ALL SELECT 'working_capital_kpis', metric, place, days FROM working_capital_days
