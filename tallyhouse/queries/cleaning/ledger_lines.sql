-- Every raw row of both ledgers, read, with the buckets that its label and its days stand for.
SELECT *,
    CASE
        WHEN spelling IN ('current', 'notdue', 'future', '0', '0-0') THEN 'Current'
        WHEN spelling IN ('1-30', '1to30', '0-30') THEN '1-30'
        WHEN spelling IN ('31-60', '31to60') THEN '31-60'
        WHEN spelling IN ('61-90', '61to90') THEN '61-90'
        WHEN spelling IN ('90+', '>90', '91+', '91plus', 'over90') THEN '90+'
        ELSE coalesce(aging_bucket, 'Unknown')
    END AS label_bucket,
    CASE WHEN days_overdue IS NOT NULL THEN
        ['Current', '1-30', '31-60', '61-90', '90+'][1 + least(4, greatest(0, ceil(days_overdue / 30)))::INTEGER]
    END AS days_bucket
FROM (
    SELECT
        ledger, read_text(company) AS company, read_text(card_name) AS card_name,
        read_text(inv_number) AS inv_number, read_date(inv_date) AS inv_date,
        read_date(inv_due_date) AS inv_due_date, read_date(payment_date_1) AS payment_date_1,
        read_date(payment_date_2) AS payment_date_2, read_text(pymnt_group) AS pymnt_group,
        read_number(extra_days) AS extra_days, read_number(days_overdue) AS days_overdue,
        read_text(aging_bucket) AS aging_bucket, read_number(doc_total) AS doc_total,
        read_number(paid_to_date) AS paid_to_date, read_number(oustanding) AS outstanding,
        replace(replace(lower(read_text(aging_bucket)), ' ', ''), 'days', '') AS spelling,
        [coalesce(cell, '') FOR cell IN [extra_days, days_overdue, doc_total, paid_to_date, oustanding]]
            AS written
    FROM (SELECT 'AR' AS ledger, * FROM raw_ar UNION ALL BY NAME SELECT 'AP' AS ledger, * FROM raw_ap)
)
