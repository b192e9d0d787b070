-- uses: overdue_exposures
SELECT ledger, company, sum(exposure)::DOUBLE AS overdue_amount, count(*) AS counterparty_count,
    first(card_name ORDER BY exposure DESC, card_name) AS largest_counterparty,
    max(exposure) / sum(exposure) AS largest_share,
    list_sum(list(exposure ORDER BY exposure DESC)[1:10]) / sum(exposure) AS top_ten_share
FROM overdue_exposures
WHERE card_name IS NOT NULL
GROUP BY ledger, company
