-- uses: fact_sales, fact_ledgers
SELECT *,
    CASE WHEN revenue_idr > 0 THEN
        outstanding / revenue_idr * (SELECT coalesce(max(inv_date) - min(inv_date) + 1, 365) FROM fact_sales)
    END AS dso_days
FROM (
    SELECT company, customer, coalesce(sum(total_idr), 0)::DOUBLE AS revenue_idr, max(inv_date) AS last_sale_date,
        coalesce(sum(outstanding), 0)::DOUBLE AS outstanding,
        coalesce(sum(overdue_amount), 0)::DOUBLE AS overdue_amount
    FROM (
        SELECT company, cust_name AS customer, total_idr, inv_date FROM fact_sales
        UNION ALL BY NAME
        SELECT company, card_name AS customer, outstanding, overdue_amount FROM fact_ledgers WHERE ledger = 'AR'
    )
    WHERE customer IS NOT NULL
    GROUP BY ALL
)
