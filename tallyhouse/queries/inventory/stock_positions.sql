-- uses: fact_inventory
SELECT company, month, product_family, product_line, warehouse,
    coalesce(sum(on_hand_qty), 0) AS on_hand_qty,
    coalesce(sum(inventory_value_idr), 0) AS inventory_value_idr,
    avg(map_cost) AS avg_map_cost,
    count(DISTINCT item_code) AS item_count,
    count(*) FILTER (is_negative_inventory) AS negative_inventory_lines,
    count(*) FILTER (is_zero_inventory) AS zero_inventory_lines,
    count(*) FILTER (is_negative_value) AS negative_value_lines
FROM fact_inventory
WHERE month IS NOT NULL
GROUP BY ALL
