-- uses: fact_sales, fact_inventory, fact_ledgers
-- The rows of the four tables that working capital is made of, each with its own columns.
SELECT company, inv_date AS sale_date, total_idr, cogs_idr AS cost FROM fact_sales
UNION ALL BY NAME
SELECT company, month AS stock_month, if(month IS NULL, NULL, inventory_value_idr) AS stock FROM fact_inventory
UNION ALL BY NAME
SELECT company, ledger, outstanding, is_overdue FROM fact_ledgers
