-- uses: fact_sales
SELECT company, product_line, invoice_lines, return_lines,
    gross::DOUBLE AS gross_revenue_idr, returned::DOUBLE AS returned_idr,
    (gross - returned)::DOUBLE AS net_revenue_idr, returned / nullif(gross, 0) AS return_rate
FROM (
    SELECT company, product_line, count(*) AS invoice_lines, count(*) FILTER (is_return) AS return_lines,
        coalesce(sum(total_idr) FILTER (NOT is_return), 0) AS gross,
        -coalesce(sum(total_idr) FILTER (is_return), 0) AS returned
    FROM (SELECT *, (quantity < 0 OR total_idr < 0) IS TRUE AS is_return FROM fact_sales)
    GROUP BY ALL
)
