-- uses: fact_inventory
WITH totals AS (
    SELECT warehouse, month, coalesce(sum(inventory_value_idr), 0) AS worth, count(DISTINCT item_code) AS items
    FROM fact_inventory
    WHERE month IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT DISTINCT ON (warehouse, month) warehouse, month, product_line
    FROM fact_inventory
    GROUP BY warehouse, month, product_line
    ORDER BY coalesce(sum(inventory_value_idr), 0) DESC, product_line
)
SELECT totals.warehouse, totals.month, totals.worth::DOUBLE AS inventory_value_idr, totals.items AS item_count,
    dense_rank() OVER (PARTITION BY totals.month ORDER BY totals.worth DESC) AS value_rank,
    (totals.worth - earlier.worth)::DOUBLE AS value_change_idr,
    leaders.product_line AS top_product_line
FROM totals
JOIN leaders ON leaders.warehouse IS NOT DISTINCT FROM totals.warehouse AND leaders.month = totals.month
LEFT JOIN totals AS earlier
    ON earlier.warehouse IS NOT DISTINCT FROM totals.warehouse AND earlier.month + INTERVAL 1 MONTH = totals.month
