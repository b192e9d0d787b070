-- uses: stock_positions
SELECT
    row_number() OVER (ORDER BY inventory_value_idr DESC, company, month, product_family, product_line, warehouse)
        AS place,
    company, month, product_family, product_line, warehouse,
    on_hand_qty::DOUBLE AS on_hand_qty, inventory_value_idr::DOUBLE AS inventory_value_idr
FROM stock_positions
QUALIFY place <= 10
