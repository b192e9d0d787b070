-- uses: fact_inventory
SELECT * REPLACE (
    on_hand_qty::DOUBLE AS on_hand_qty, map_cost::DOUBLE AS map_cost, trans_value::DOUBLE AS trans_value,
    inventory_value_idr::DOUBLE AS inventory_value_idr
)
FROM fact_inventory
