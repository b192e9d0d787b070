-- The winning version of each item, with its first arrival and the item's number of versions.
SELECT * EXCLUDE (written, src_order),
    read_number(written)::DOUBLE AS avg_cost,
    coalesce(item_category, item_group, 'Unknown') AS product_family,
    coalesce(parent_name, product_family) AS product_line,
    src_order,
    count(*) OVER (PARTITION BY company, item_code) AS version_count
FROM (
    SELECT
        read_text(company) AS company, read_text(item_group) AS item_group,
        read_text(item_category) AS item_category, read_text(parent_code) AS parent_code,
        read_text(parent_name) AS parent_name, read_text(item_code) AS item_code,
        read_text(item_name) AS item_name, read_text(invntry_uom) AS invntry_uom,
        coalesce(avg_cost, '') AS written, min(src_order) AS src_order
    FROM raw_products
    GROUP BY ALL
)
QUALIFY src_order = max(src_order) OVER (PARTITION BY company, item_code)
