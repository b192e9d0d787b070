-- uses: fact_ledgers
SELECT ledger, company, aging_bucket AS old_bucket,
    CASE
        WHEN age IS NULL THEN 'Unknown'
        ELSE ['Current', '1-30', '31-60', '61-90', '90+'][1 + least(4, greatest(0, ceil(age / 30)))::INTEGER]
    END AS new_bucket,
    count(*) AS record_count, sum(outstanding)::DOUBLE AS outstanding, max(age) AS max_days_overdue
FROM (SELECT *, DATE '2026-02-28' - inv_due_date AS age FROM fact_ledgers WHERE outstanding > 0)
GROUP BY ALL
