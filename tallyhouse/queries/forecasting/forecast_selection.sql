-- uses: fact_sales
SELECT company, product_line, revenue::DOUBLE AS revenue_idr, sold::DOUBLE AS quantity_sold,
    row_number() OVER (PARTITION BY company ORDER BY revenue DESC, product_line) AS revenue_place,
    row_number() OVER (PARTITION BY company ORDER BY sold DESC, product_line) AS quantity_place
FROM (
    SELECT company, product_line, coalesce(sum(total_idr), 0) AS revenue, coalesce(sum(quantity), 0) AS sold
    FROM fact_sales
    WHERE month IS NOT NULL
    GROUP BY ALL
)
QUALIFY least(revenue_place, quantity_place) <= 5
