-- uses: fact_sales, fact_purchases, fact_inventory, clean_products
WITH facts AS (
    SELECT 'fact_sales' AS table_name, company, item_code, product_family, product_line FROM fact_sales
    UNION ALL SELECT 'fact_purchases', company, item_code, product_family, product_line FROM fact_purchases
    UNION ALL SELECT 'fact_inventory', company, item_code, product_family, product_line FROM fact_inventory
), compared AS (
    SELECT facts.*,
        facts.company IS NOT NULL AND facts.item_code IS NOT NULL AS is_keyed,
        facts.product_family = master.product_family AND facts.product_line = master.product_line AS agrees
    FROM facts LEFT JOIN clean_products AS master USING (company, item_code)
)
SELECT table_name, company, count(*) AS record_count,
    count(*) FILTER (NOT is_keyed) AS unkeyed_rows,
    count(*) FILTER (is_keyed AND agrees IS NULL) AS unlisted_rows,
    count(*) FILTER (NOT agrees) AS conflicting_rows,
    count(*) FILTER (agrees) AS matching_rows,
    count(DISTINCT item_code) FILTER (is_keyed AND agrees IS NULL) AS unlisted_items
FROM compared
GROUP BY ALL
