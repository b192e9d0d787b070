-- uses: ledger_lines
SELECT * EXCLUDE (written, spelling) REPLACE (coalesce(days_bucket, label_bucket) AS aging_bucket),
    aging_bucket AS source_aging_bucket,
    coalesce(days_overdue > 0, false) AS is_overdue,
    if(is_overdue, 'Overdue', 'Current/Future') AS aging_status,
    if(is_overdue, 0, outstanding) AS current_or_future_amount,
    if(is_overdue, outstanding, 0) AS overdue_amount,
    date_trunc('month', inv_date)::DATE AS invoice_month,
    date_trunc('month', inv_due_date)::DATE AS due_month
FROM (SELECT DISTINCT * FROM ledger_lines)
