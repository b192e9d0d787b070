-- uses: fact_sales
SELECT company, cust_name, revenue::DOUBLE AS revenue_idr,
    row_number() OVER largest_first AS place,
    revenue / sum(revenue) OVER (PARTITION BY company) AS revenue_share,
    sum(revenue) OVER largest_first / sum(revenue) OVER (PARTITION BY company) AS cumulative_share
FROM (SELECT company, cust_name, sum(total_idr) AS revenue FROM fact_sales GROUP BY ALL)
WHERE cust_name IS NOT NULL AND revenue > 0
WINDOW largest_first AS (PARTITION BY company ORDER BY revenue DESC, cust_name)
