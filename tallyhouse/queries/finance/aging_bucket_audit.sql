-- uses: fact_ledgers
SELECT ledger, label_bucket, days_bucket, count(*) AS record_count,
    coalesce(sum(outstanding), 0)::DOUBLE AS outstanding,
    days_bucket IS NOT NULL AND days_bucket <> label_bucket AS is_conflict
FROM fact_ledgers
GROUP BY ALL
