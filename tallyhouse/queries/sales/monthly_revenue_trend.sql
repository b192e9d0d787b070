-- uses: fact_sales
SELECT month, coalesce(sum(total_idr), 0)::DOUBLE AS revenue_idr
FROM fact_sales
WHERE month IS NOT NULL
GROUP BY month
