SELECT * EXCLUDE (written),
    coalesce(item_category, item_group, 'Unknown') AS product_family,
    coalesce(parent_name, product_family) AS product_line,
    date_trunc('month', movement_date)::DATE AS month,
    on_hand_qty * map_cost AS inventory_value_idr,
    coalesce(on_hand_qty < 0, false) AS is_negative_inventory,
    coalesce(on_hand_qty = 0, true) AS is_zero_inventory,
    coalesce(inventory_value_idr < 0, false) AS is_negative_value
FROM (
    SELECT DISTINCT
        read_text(company) AS company, read_date(movement_date) AS movement_date,
        read_text(item_group) AS item_group, read_text(item_category) AS item_category,
        read_text(parent_code) AS parent_code, read_text(parent_name) AS parent_name,
        read_text(item_code) AS item_code, read_text(item_name) AS item_name, read_text(warehouse) AS warehouse,
        read_number(on_hand_qty) AS on_hand_qty, read_number(map_cost) AS map_cost,
        read_number(trans_value) AS trans_value,
        [coalesce(cell, '') FOR cell IN [on_hand_qty, map_cost, trans_value]] AS written
    FROM raw_inventory
)
