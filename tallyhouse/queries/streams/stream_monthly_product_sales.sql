-- uses: monthly_product_sales
SELECT * EXCLUDE (avg_selling_price_idr, gross_margin_pct) FROM monthly_product_sales
