-- uses: null_counts
WITH sizes (table_name, raw_rows, characters) AS (
    SELECT 'fact_sales', (SELECT count(*) FROM raw_sales), sum(length(concat(
        company, cust_name, item_group, item_category, parent_code, parent_name, item_code, item_name,
        product_family, product_line
    ))) FROM fact_sales
    UNION ALL SELECT 'fact_purchases', (SELECT count(*) FROM raw_purchases), sum(length(concat(
        company, card_name, itms_grp_nam, item_category, parent_code, parent_name, item_code, item_name,
        doc_currency, product_family, product_line
    ))) FROM fact_purchases
    UNION ALL SELECT 'fact_inventory', (SELECT count(*) FROM raw_inventory), sum(length(concat(
        company, item_group, item_category, parent_code, parent_name, item_code, item_name, warehouse,
        product_family, product_line
    ))) FROM fact_inventory
    UNION ALL SELECT 'fact_ar', (SELECT count(*) FROM raw_ar), sum(length(concat(
        company, card_name, inv_number, pymnt_group, aging_bucket, source_aging_bucket, aging_status
    ))) FROM clean_ar
    UNION ALL SELECT 'fact_ap', (SELECT count(*) FROM raw_ap), sum(length(concat(
        company, card_name, inv_number, pymnt_group, aging_bucket, source_aging_bucket, aging_status
    ))) FROM clean_ap
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM raw_products), sum(length(concat(
        company, item_group, item_category, parent_code, parent_name, item_code, item_name, invntry_uom,
        product_family, product_line
    ))) FROM clean_products
)
SELECT table_name, raw_rows, records AS clean_rows, raw_rows - records AS removed_rows,
    sum(issues)::BIGINT AS null_cells, coalesce(characters, 0)::BIGINT AS text_chars
FROM sizes JOIN null_counts USING (table_name)
GROUP BY ALL
