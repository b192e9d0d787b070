-- uses: fact_ledgers
SELECT ledger, company, card_name, sum(outstanding) AS exposure,
    max(days_overdue)::DOUBLE AS max_days_overdue, count(DISTINCT inv_number) AS overdue_documents
FROM fact_ledgers
WHERE overdue_amount > 0
GROUP BY ALL
