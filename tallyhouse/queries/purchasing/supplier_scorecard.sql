-- uses: fact_purchases, fact_ledgers
SELECT company, card_name AS supplier,
    count(is_late_delivery) AS po_lines,
    coalesce(sum(quantity * price_usd), 0)::DOUBLE AS spend_usd,
    count(*) FILTER (is_late_delivery) AS late_delivery_count,
    late_delivery_count / nullif(count(delivery_delay_days), 0) AS late_rate,
    avg(purchase_lead_time_days) AS avg_lead_time_days,
    coalesce(sum(outstanding), 0)::DOUBLE AS outstanding,
    coalesce(sum(overdue_amount), 0)::DOUBLE AS overdue_amount
FROM (SELECT * FROM fact_purchases UNION ALL BY NAME SELECT * FROM fact_ledgers WHERE ledger = 'AP')
WHERE card_name IS NOT NULL
GROUP BY company, card_name
