-- uses: inventory_value_by_product_line
SELECT row_number() OVER (ORDER BY inventory_value_idr DESC, product_line) AS place, *
FROM inventory_value_by_product_line
QUALIFY place <= 10
