-- uses: fact_sales, fact_purchases, fact_inventory, fact_ledgers
-- A view has one row per distinct key, and its control total is the total of the rows that it covers.
WITH sold AS (SELECT DISTINCT * FROM fact_sales),
    bought AS (SELECT DISTINCT * FROM fact_purchases),
    held AS (SELECT DISTINCT * FROM fact_inventory WHERE month IS NOT NULL),
    ar AS (SELECT DISTINCT * FROM fact_ledgers WHERE ledger = 'AR'),
    ap AS (SELECT DISTINCT * FROM fact_ledgers WHERE ledger = 'AP'),
totals (name, row_count, amount) AS (
    SELECT 'fact_sales', count(*), sum(total_idr)::DOUBLE FROM sold
    UNION ALL SELECT 'monthly_sales_summary', count(DISTINCT (company, month)), sum(total_idr)
    FROM sold WHERE month IS NOT NULL
    UNION ALL
    SELECT 'monthly_product_sales', count(DISTINCT (company, month, product_family, product_line)), sum(total_idr)
    FROM sold WHERE month IS NOT NULL
    UNION ALL
    SELECT 'product_line_performance', count(DISTINCT (company, product_family, product_line)), sum(total_idr)
    FROM sold
    UNION ALL SELECT 'customer_performance', count(DISTINCT (company, cust_name)), sum(total_idr) FROM sold
    UNION ALL SELECT 'purchase_supplier_product',
        count(DISTINCT (company, card_name, product_family, product_line)), sum(quantity)
    FROM bought
    UNION ALL
    SELECT 'purchase_price_trend', count(DISTINCT (company, month, product_family, product_line)), sum(quantity)
    FROM bought WHERE month IS NOT NULL
    UNION ALL
    SELECT 'late_delivery_categories', count(DISTINCT (company, card_name, product_family, product_line)), count(*)
    FROM bought WHERE is_late_delivery
    UNION ALL SELECT 'monthly_inventory_summary',
        count(DISTINCT (company, month, product_family, product_line, warehouse)), sum(inventory_value_idr)
    FROM held
    UNION ALL SELECT 'inventory_value_by_product_line', count(DISTINCT product_line), sum(inventory_value_idr)
    FROM held WHERE month = (SELECT max(month) FROM held)
    UNION ALL SELECT 'ar_aging_summary', count(DISTINCT (company, aging_bucket)), sum(outstanding) FROM ar
    UNION ALL SELECT 'ap_aging_summary', count(DISTINCT (company, aging_bucket)), sum(outstanding) FROM ap
    UNION ALL SELECT 'top_customers_overdue_ar', count(DISTINCT (company, card_name)), sum(outstanding)
    FROM ar WHERE overdue_amount > 0
    UNION ALL SELECT 'top_suppliers_overdue_ap', count(DISTINCT (company, card_name)), sum(outstanding)
    FROM ap WHERE overdue_amount > 0
    UNION ALL SELECT 'working_capital_kpis', 1, coalesce(max(inv_date) - min(inv_date) + 1, 365) * (
        (SELECT coalesce(sum(outstanding), 0) FROM ar) / nullif(sum(total_idr), 0)
        + (SELECT coalesce(sum(inventory_value_idr) / count(DISTINCT month), 0) FROM held) / nullif(sum(cogs_idr), 0)
        - (SELECT coalesce(sum(outstanding), 0) FROM ap) / nullif(sum(cogs_idr), 0)
    )
    FROM sold
)
SELECT name || '_sql' AS view_name, row_count, coalesce(amount, 0) AS control_total FROM totals
