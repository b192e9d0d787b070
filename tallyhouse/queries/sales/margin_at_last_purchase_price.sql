-- uses: fact_sales, fact_purchases
WITH prices AS (
    SELECT company, item_code, doc_date, avg(price_usd) AS unit_cost
    FROM fact_purchases
    WHERE price_usd > 0 AND doc_date IS NOT NULL AND company IS NOT NULL AND item_code IS NOT NULL
    GROUP BY ALL
), priced AS (
    SELECT sale.company, month, total_usd, quantity * unit_cost AS cost,
        cost IS NOT NULL AND total_usd IS NOT NULL AS is_costed
    FROM (SELECT * FROM fact_sales WHERE month IS NOT NULL) AS sale
    ASOF LEFT JOIN prices
        ON sale.company = prices.company AND sale.item_code = prices.item_code AND inv_date >= doc_date
)
SELECT company, month, count(*) AS invoice_lines, count(*) FILTER (is_costed) AS costed_lines,
    coalesce(sum(total_usd) FILTER (is_costed), 0)::DOUBLE AS revenue_usd,
    coalesce(sum(cost) FILTER (is_costed), 0) AS purchase_cost_usd,
    (revenue_usd - purchase_cost_usd) / nullif(revenue_usd, 0) AS margin_pct
FROM priced
GROUP BY company, month
