-- uses: fact_sales, fact_purchases, fact_inventory, clean_ar, clean_ap, clean_products
-- The rows of each cleaned table and the nulls in each of its columns.
SELECT table_name, column_name, records, records - filled AS issues
FROM (
    SELECT 'fact_sales' AS table_name, count(*) AS records, count(COLUMNS(*)) FROM fact_sales
    UNION ALL BY NAME
    SELECT 'fact_purchases' AS table_name, count(*) AS records, count(COLUMNS(*)) FROM fact_purchases
    UNION ALL BY NAME
    SELECT 'fact_inventory' AS table_name, count(*) AS records, count(COLUMNS(*)) FROM fact_inventory
    UNION ALL BY NAME
    SELECT 'fact_ar' AS table_name, count(*) AS records, count(COLUMNS(*)) FROM clean_ar
    UNION ALL BY NAME
    SELECT 'fact_ap' AS table_name, count(*) AS records, count(COLUMNS(*)) FROM clean_ap
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, count(*) AS records, count(COLUMNS(*)) FROM clean_products
) UNPIVOT (filled FOR column_name IN (* EXCLUDE (table_name, records)))
