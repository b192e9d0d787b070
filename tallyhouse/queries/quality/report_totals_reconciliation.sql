-- uses: monthly_sales_summary, monthly_product_sales, product_line_performance, customer_performance
-- uses: purchase_supplier_product, purchase_price_trend, monthly_inventory_summary
-- uses: ar_aging_summary, ap_aging_summary
WITH reports (report_name, source, is_monthly, reported) AS (
    SELECT 'monthly_sales_summary', 'sales', true, fsum(revenue_idr) FROM monthly_sales_summary
    UNION ALL SELECT 'monthly_product_sales', 'sales', true, fsum(revenue_idr) FROM monthly_product_sales
    UNION ALL SELECT 'product_line_performance', 'sales', false, fsum(revenue_idr) FROM product_line_performance
    UNION ALL SELECT 'customer_performance', 'sales', false, fsum(revenue_idr) FROM customer_performance
    UNION ALL
    SELECT 'purchase_supplier_product', 'purchases', false, fsum(purchase_quantity) FROM purchase_supplier_product
    UNION ALL SELECT 'purchase_price_trend', 'purchases', true, fsum(purchase_quantity) FROM purchase_price_trend
    UNION ALL
    SELECT 'monthly_inventory_summary', 'stock', true, fsum(inventory_value_idr) FROM monthly_inventory_summary
    UNION ALL SELECT 'ar_aging_summary', 'AR', false, fsum(outstanding) FROM ar_aging_summary
    UNION ALL SELECT 'ap_aging_summary', 'AP', false, fsum(outstanding) FROM ap_aging_summary
), facts (source, amount, is_undated) AS (
    SELECT 'sales', total_idr, month IS NULL FROM fact_sales
    UNION ALL SELECT 'purchases', quantity, month IS NULL FROM fact_purchases
    UNION ALL SELECT 'stock', inventory_value_idr, month IS NULL FROM fact_inventory
    UNION ALL SELECT ledger, outstanding, false FROM fact_ledgers
)
SELECT report_name, coalesce(reported, 0) AS report_total, coalesce(sum(amount), 0)::DOUBLE AS fact_total,
    coalesce(sum(amount) FILTER (is_monthly AND is_undated), 0)::DOUBLE AS undated_total,
    abs(report_total + undated_total - fact_total) <= 1e-9 * greatest(abs(fact_total), 1) AS is_balanced
FROM reports LEFT JOIN facts USING (source)
GROUP BY report_name, reported
