-- uses: fact_inventory
SELECT company, item_code, warehouse, movement_date, count(*) AS row_count,
    coalesce(sum(on_hand_qty), 0)::DOUBLE AS on_hand_qty,
    coalesce(sum(inventory_value_idr), 0)::DOUBLE AS inventory_value_idr
FROM fact_inventory
WHERE movement_date IS NOT NULL AND item_code IS NOT NULL
GROUP BY company, item_code, warehouse, movement_date
QUALIFY movement_date = max(movement_date) OVER (PARTITION BY company, item_code, warehouse)
