-- uses: fact_payments
WITH months AS (
    SELECT company, date_trunc('month', payment_date)::DATE AS month, count(*) AS transfer_count,
        coalesce(sum(amount) FILTER (ledger = 'AR'), 0) AS received,
        coalesce(sum(amount) FILTER (ledger = 'AP'), 0) AS paid,
        coalesce(sum(amount), 0) - received - paid AS unassigned
    FROM fact_payments GROUP BY company, month
)
SELECT company, month, transfer_count, received::DOUBLE AS received_idr, paid::DOUBLE AS paid_idr,
    unassigned::DOUBLE AS unassigned_idr, (received - paid)::DOUBLE AS net_idr,
    (
        SELECT sum(earlier.received - earlier.paid) FROM months AS earlier
        WHERE earlier.company IS NOT DISTINCT FROM months.company AND earlier.month <= months.month
    )::DOUBLE AS cumulative_net_idr
FROM months
