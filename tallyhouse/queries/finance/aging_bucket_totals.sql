-- uses: fact_ledgers
SELECT ledger, aging_bucket,
    coalesce(list_position(['Current', '1-30', '31-60', '61-90', '90+'], aging_bucket) - 1, 5)::BIGINT
        AS bucket_order,
    coalesce(sum(outstanding), 0)::DOUBLE AS outstanding
FROM fact_ledgers
GROUP BY ALL
