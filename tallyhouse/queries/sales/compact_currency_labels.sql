-- uses: fact_sales
-- Sizes are whole ten-thousandths, and `step` is what the label's last digit stands for.
WITH customers AS (
    SELECT company, cust_name, coalesce(sum(total_idr), 0) AS revenue FROM fact_sales GROUP BY ALL
), rounded AS (
    SELECT *,
        (abs(revenue)::DECIMAL(30, 4) * 10000)::HUGEINT AS size,
        CASE WHEN size >= 1e13 THEN 'B' WHEN size >= 1e10 THEN 'M' WHEN size >= 1e7 THEN 'K' END AS suffix,
        (CASE suffix WHEN 'B' THEN 1e12 WHEN 'M' THEN 1e9 WHEN 'K' THEN 1e6 ELSE 1e4 END)::HUGEINT AS step,
        (size // step + (2 * (size % step) + (size // step) % 2 > step)::INTEGER)::BIGINT AS steps
    FROM customers
)
SELECT company, cust_name, revenue::DOUBLE AS revenue_idr,
    if(revenue < 0, '-', '')
        || if(suffix IS NULL, format('{:,}', steps), format('{}.{}{}', steps // 10, steps % 10, suffix))
        || ' IDR' AS label
FROM rounded
