-- uses: purchase_lines
SELECT company, po_number, item_code, doc_date, card_name, expected_deliv_date, actual_deliv_date,
    quantity::DOUBLE AS quantity, price_usd::DOUBLE AS price_usd,
    CASE WHEN is_late_delivery THEN 'late' WHEN has_actual_delivery_date THEN 'delivered' ELSE 'open' END AS status,
    count(*) OVER (PARTITION BY company, po_number, item_code, doc_date) AS version_count
FROM (SELECT * EXCLUDE (load_date), min(load_date) AS first_load FROM purchase_lines GROUP BY ALL)
WHERE company IS NOT NULL AND po_number IS NOT NULL AND item_code IS NOT NULL AND doc_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY company, po_number, item_code, doc_date
    ORDER BY actual_deliv_date DESC NULLS LAST, first_load DESC, expected_deliv_date DESC NULLS LAST,
        quantity DESC NULLS LAST, price_usd DESC NULLS LAST, card_name DESC NULLS LAST
)
