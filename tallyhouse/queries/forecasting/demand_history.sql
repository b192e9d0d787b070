-- uses: fact_sales
WITH calendar AS (
    SELECT company, product_line,
        unnest(generate_series(min(month), (SELECT max(month) FROM fact_sales), INTERVAL 1 MONTH))::DATE AS month
    FROM fact_sales
    GROUP BY company, product_line
)
SELECT calendar.*, coalesce(sum(quantity), 0)::DOUBLE AS quantity_sold, count(sale.month) = 0 AS is_filled
FROM calendar
LEFT JOIN fact_sales AS sale
    ON sale.company IS NOT DISTINCT FROM calendar.company
    AND sale.product_line = calendar.product_line
    AND sale.month = calendar.month
GROUP BY ALL
