SELECT * EXCLUDE (written)
FROM (
    SELECT DISTINCT read_text(ledger) AS ledger, read_text(company) AS company, read_text(card_name) AS card_name,
        read_text(inv_number) AS inv_number, read_date(inv_due_date) AS inv_due_date,
        read_date(payment_date) AS payment_date, read_number(amount) AS amount, coalesce(amount, '') AS written
    FROM raw_payments
)
