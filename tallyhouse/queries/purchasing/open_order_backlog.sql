-- uses: purchase_line_upsert
WITH open_lines AS (
    SELECT company, card_name, last_day(month) AS month_end, month_end - expected_deliv_date AS days_overdue,
        quantity::DECIMAL(19, 4) * price_usd::DECIMAL(19, 4) AS value
    FROM purchase_line_upsert,
        unnest(generate_series(date_trunc('month', doc_date), DATE '2025-12-01', INTERVAL 1 MONTH)) AS months(month)
    WHERE coalesce(actual_deliv_date > month_end, true)
)
SELECT company, card_name, month_end, count(*) AS open_lines, count(*) FILTER (days_overdue > 0) AS overdue_lines,
    coalesce(sum(value), 0)::DOUBLE AS open_value_usd,
    coalesce(sum(value) FILTER (days_overdue > 0), 0)::DOUBLE AS overdue_value_usd,
    max(days_overdue) FILTER (days_overdue > 0) AS max_days_overdue
FROM open_lines
GROUP BY ALL
