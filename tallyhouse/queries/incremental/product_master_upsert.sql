-- uses: current_products
SELECT * FROM current_products
