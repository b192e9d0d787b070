-- uses: fact_ledgers, fact_payments
WITH payments AS (
    SELECT DISTINCT ledger, company, card_name, inv_number, inv_due_date, payment_date,
        payment_date - inv_due_date AS delay
    FROM fact_ledgers, unnest([payment_date_1, payment_date_2]) AS days(payment_date)
    WHERE payment_date >= inv_date AND inv_due_date IS NOT NULL
), weights AS (
    SELECT * EXCLUDE (amount), sum(amount) AS weight FROM fact_payments GROUP BY ALL HAVING weight > 0
)
SELECT ledger, company, card_name, count(*) AS payment_count, count(*) FILTER (delay > 0) AS late_payment_count,
    avg(delay) AS avg_delay_days, max(delay) AS max_delay_days, count(weight) AS weighted_payment_count,
    coalesce(sum(weight), 0)::DOUBLE AS paid_idr, sum(weight * delay)::DOUBLE / sum(weight) AS weighted_delay_days
FROM payments LEFT JOIN weights USING (ledger, company, card_name, inv_number, inv_due_date, payment_date)
GROUP BY ALL
