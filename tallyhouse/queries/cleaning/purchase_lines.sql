-- Every raw purchase row, read and extended. `written` keeps the number cells as they came.
SELECT *,
    coalesce(item_category, itms_grp_nam, 'Unknown') AS product_family,
    coalesce(parent_name, product_family) AS product_line,
    date_trunc('month', doc_date)::DATE AS month,
    actual_deliv_date - doc_date AS purchase_lead_time_days,
    actual_deliv_date - expected_deliv_date AS delivery_delay_days,
    actual_deliv_date IS NOT NULL AS has_actual_delivery_date,
    coalesce(actual_deliv_date > expected_deliv_date, false) AS is_late_delivery
FROM (
    SELECT
        read_text(company) AS company,
        CASE WHEN read_number(po_number) % 1 = 0 THEN read_number(po_number)::BIGINT END AS po_number,
        read_date(doc_date) AS doc_date, read_date(expected_deliv_date) AS expected_deliv_date,
        read_date(actual_deliv_date) AS actual_deliv_date, read_text(card_name) AS card_name,
        read_text(itms_grp_nam) AS itms_grp_nam, read_text(item_category) AS item_category,
        read_text(parent_code) AS parent_code, read_text(parent_name) AS parent_name,
        read_text(item_code) AS item_code, read_text(item_name) AS item_name,
        read_number(quantity) AS quantity, read_text(doc_currency) AS doc_currency,
        read_number(doc_price) AS doc_price, read_number(doc_rate) AS doc_rate,
        read_number(exc_rate) AS exc_rate, read_number(price_usd) AS price_usd,
        [coalesce(cell, '') FOR cell IN [po_number, quantity, doc_price, doc_rate, exc_rate, price_usd]]
            AS written,
        load_date
    FROM raw_purchases
)
