-- Every raw sales row, read and extended. `written` keeps the number cells as they came.
SELECT *,
    coalesce(item_category, item_group, 'Unknown') AS product_family,
    coalesce(parent_name, product_family) AS product_line,
    date_trunc('month', inv_date)::DATE AS month,
    quantity * moving_avg_cost AS cogs_idr,
    total_idr - cogs_idr AS gross_profit_idr,
    gross_profit_idr / nullif(total_idr, 0) AS gross_margin_pct
FROM (
    SELECT
        read_text(company) AS company, read_date(inv_date) AS inv_date, read_text(cust_name) AS cust_name,
        read_text(item_group) AS item_group, read_text(item_category) AS item_category,
        read_text(parent_code) AS parent_code, read_text(parent_name) AS parent_name,
        read_text(item_code) AS item_code, read_text(item_name) AS item_name,
        read_number(quantity) AS quantity, read_number(price_usd) AS price_usd,
        read_number(total_usd) AS total_usd, read_number(price_idr) AS price_idr,
        read_number(total_idr) AS total_idr, read_number(moving_avg_cost) AS moving_avg_cost,
        [coalesce(cell, '') FOR cell IN [quantity, price_usd, total_usd, price_idr, total_idr, moving_avg_cost]]
            AS written,
        load_date
    FROM raw_sales
)
