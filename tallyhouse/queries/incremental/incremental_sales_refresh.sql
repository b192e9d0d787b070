-- uses: sales_lines
SELECT company, month,
    coalesce(sum(quantity), 0)::DOUBLE AS quantity_sold,
    coalesce(sum(total_idr), 0)::DOUBLE AS revenue_idr,
    coalesce(sum(cogs_idr), 0)::DOUBLE AS cogs_idr,
    count(DISTINCT cust_name) AS customer_count, count(*) AS invoice_line_count,
    min(batch)::BIGINT AS first_batch, max(batch)::BIGINT AS last_batch
FROM (
    SELECT * EXCLUDE (load_date),
        min(CASE WHEN load_date < DATE '2025-07-01' THEN 1 WHEN load_date < DATE '2026-01-01' THEN 2 ELSE 3 END)
            AS batch
    FROM sales_lines
    WHERE month IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
