-- uses: fact_sales
SELECT row_number() OVER (ORDER BY revenue DESC, product_line) AS place,
    product_line, revenue::DOUBLE AS revenue_idr
FROM (SELECT product_line, coalesce(sum(total_idr), 0) AS revenue FROM fact_sales GROUP BY ALL)
QUALIFY place <= 10
