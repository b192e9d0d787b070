-- uses: fact_ledgers, fact_payments
WITH booked AS (
    SELECT {ledger: ledger, company: company, card_name: card_name, inv_number: inv_number, inv_due_date: inv_due_date}
        AS instalment, count(*) AS row_count, sum(paid_to_date) AS amount
    FROM fact_ledgers GROUP BY ALL
), moved AS (
    SELECT {ledger: ledger, company: company, card_name: card_name, inv_number: inv_number, inv_due_date: inv_due_date}
        AS instalment, count(*) AS row_count, sum(amount) AS amount
    FROM fact_payments GROUP BY ALL
), paired AS (
    SELECT unnest(coalesce(booked.instalment, moved.instalment)),
        coalesce(booked.row_count, 0) AS ledger_rows, coalesce(booked.amount, 0) AS booked_idr,
        coalesce(moved.row_count, 0) AS transfer_count, coalesce(moved.amount, 0) AS transferred_idr
    FROM booked FULL JOIN moved ON booked.instalment IS NOT DISTINCT FROM moved.instalment
)
SELECT * REPLACE (booked_idr::DOUBLE AS booked_idr, transferred_idr::DOUBLE AS transferred_idr),
    CASE
        WHEN ledger || company || card_name || inv_number || inv_due_date IS NULL THEN 'incomplete_key'
        WHEN ledger_rows = 0 THEN 'unknown_document'
        WHEN 50 * abs(transferred_idr - booked_idr) > greatest(50000, abs(booked_idr)) THEN 'mismatch'
        WHEN transfer_count = 0 THEN 'no_transfer'
        ELSE 'matched'
    END AS status
FROM paired
