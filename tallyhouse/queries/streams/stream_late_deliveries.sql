-- uses: clean_purchases
SELECT company, po_number, card_name, item_code, product_line, quantity, expected_deliv_date,
    actual_deliv_date, delivery_delay_days
FROM clean_purchases
WHERE is_late_delivery
