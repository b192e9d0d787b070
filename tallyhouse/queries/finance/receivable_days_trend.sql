-- uses: month_end_ledger_history, fact_sales
WITH balances AS (
    SELECT company, month_end, (date_trunc('month', month_end) - INTERVAL 2 MONTH)::DATE AS period_start,
        sum(outstanding) AS balance, coalesce(sum(outstanding) FILTER (aging_bucket != 'Current'), 0) AS overdue
    FROM month_end_ledger_history WHERE ledger = 'AR' GROUP BY ALL
)
SELECT balances.company, month_end, balance AS outstanding, overdue AS overdue_amount,
    coalesce(sum(total_idr), 0)::DOUBLE AS revenue_3m_idr,
    CASE WHEN sum(total_idr) > 0 THEN balance / sum(total_idr) * (month_end - period_start + 1) END AS dso_days
FROM balances
LEFT JOIN fact_sales ON fact_sales.company = balances.company AND inv_date BETWEEN period_start AND month_end
GROUP BY balances.company, month_end, period_start, balance, overdue
