-- uses: fact_ledgers, fact_payments
WITH invoiced AS (
    SELECT ledger, company, card_name, inv_number, inv_due_date, last_day(month) AS month_end,
        coalesce(sum(doc_total), 0) AS invoiced
    FROM fact_ledgers, unnest(generate_series(invoice_month, DATE '2025-12-01', INTERVAL 1 MONTH)) AS months(month)
    WHERE company || card_name || inv_number || inv_due_date IS NOT NULL
    GROUP BY ALL
), balances AS (
    SELECT ledger, company, card_name, inv_number, inv_due_date, month_end,
        any_value(invoiced) - coalesce(sum(amount) FILTER (payment_date <= month_end), 0) AS balance
    FROM invoiced LEFT JOIN fact_payments USING (ledger, company, card_name, inv_number, inv_due_date)
    GROUP BY ALL
)
SELECT ledger, company, month_end,
    ['Current', '1-30', '31-60', '61-90', '90+'][
        1 + least(4, greatest(0, ceil((month_end - inv_due_date) / 30)))::INTEGER
    ] AS aging_bucket,
    sum(balance)::DOUBLE AS outstanding, count(*) AS instalment_count
FROM balances WHERE balance > 0
GROUP BY ALL
