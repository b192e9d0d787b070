-- uses: fact_ledgers
SELECT company, aging_bucket,
    coalesce(sum(outstanding), 0)::DOUBLE AS outstanding,
    coalesce(sum(outstanding) FILTER (is_overdue), 0)::DOUBLE AS overdue_amount,
    coalesce(sum(outstanding) FILTER (NOT is_overdue), 0)::DOUBLE AS current_or_future_amount,
    count(DISTINCT inv_number) FILTER (outstanding > 0) AS document_count,
    count(DISTINCT card_name) FILTER (outstanding > 0) AS counterparty_count,
    count(*) AS record_count,
    ledger AS "table"
FROM fact_ledgers
GROUP BY ledger, company, aging_bucket
