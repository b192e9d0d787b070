-- uses: fact_ledgers
SELECT company, due_month, incoming::DOUBLE AS receivable_idr, outgoing::DOUBLE AS payable_idr,
    (incoming - outgoing)::DOUBLE AS net_idr,
    CASE WHEN due_month IS NOT NULL THEN
        sum(incoming - outgoing) OVER (PARTITION BY company, due_month IS NULL ORDER BY due_month)::DOUBLE
    END AS cumulative_net_idr
FROM (
    SELECT company, due_month,
        sum(if(ledger = 'AR', outstanding, 0)) AS incoming, sum(if(ledger = 'AP', outstanding, 0)) AS outgoing
    FROM fact_ledgers
    WHERE outstanding <> 0
    GROUP BY ALL
)
