-- uses: fact_ledgers
SELECT * EXCLUDE (label_bucket, days_bucket) REPLACE (
    extra_days::DOUBLE AS extra_days, days_overdue::DOUBLE AS days_overdue, doc_total::DOUBLE AS doc_total,
    paid_to_date::DOUBLE AS paid_to_date, outstanding::DOUBLE AS outstanding,
    current_or_future_amount::DOUBLE AS current_or_future_amount, overdue_amount::DOUBLE AS overdue_amount
)
FROM fact_ledgers
