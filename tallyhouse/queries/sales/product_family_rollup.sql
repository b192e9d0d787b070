-- uses: fact_sales
SELECT *,
    gross_profit_idr / nullif(revenue_idr, 0) AS gross_margin_pct,
    revenue_idr / nullif((SELECT sum(total_idr) FROM fact_sales), 0) AS revenue_share
FROM (
    SELECT ['company_family', 'company', 'family', 'total'][grouping(company, product_family) + 1] AS grain,
        company, product_family,
        coalesce(sum(quantity), 0)::DOUBLE AS quantity_sold,
        coalesce(sum(total_idr), 0)::DOUBLE AS revenue_idr,
        coalesce(sum(gross_profit_idr), 0)::DOUBLE AS gross_profit_idr,
        count(DISTINCT cust_name) AS customer_count
    FROM fact_sales
    GROUP BY CUBE (company, product_family)
)
