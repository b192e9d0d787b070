-- uses: current_products
SELECT * EXCLUDE (src_order, version_count) FROM current_products
