-- uses: ledger_lines
SELECT ledger, aging_bucket AS source_label, label_bucket AS aging_bucket,
    coalesce(list_position(['Current', '1-30', '31-60', '61-90', '90+'], label_bucket) - 1, 5)::BIGINT
        AS bucket_order,
    count(*) AS row_count
FROM ledger_lines
GROUP BY ALL
