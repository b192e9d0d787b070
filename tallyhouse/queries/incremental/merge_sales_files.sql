-- uses: file_statuses
WITH delivered AS (
    SELECT
        fields[list_position(names, 'company')] AS company,
        fields[list_position(names, 'inv_date')] AS inv_date,
        fields[list_position(names, 'cust_name')] AS cust_name,
        fields[list_position(names, 'item_group')] AS item_group,
        fields[list_position(names, 'item_category')] AS item_category,
        fields[list_position(names, 'parent_code')] AS parent_code,
        fields[list_position(names, 'parent_name')] AS parent_name,
        fields[list_position(names, 'item_code')] AS item_code,
        fields[list_position(names, 'item_name')] AS item_name,
        fields[list_position(names, 'quantity')] AS quantity,
        fields[list_position(names, 'price_usd')] AS price_usd,
        fields[list_position(names, 'total_usd')] AS total_usd,
        fields[list_position(names, 'price_idr')] AS price_idr,
        fields[list_position(names, 'total_idr')] AS total_idr,
        fields[list_position(names, 'moving_avg_cost')] AS moving_avg_cost
    FROM file_statuses JOIN delivered_lines USING (file_id, dataset)
    WHERE dataset = 'sales' AND status = 'loaded' AND position > 1 AND len(fields) = len(names)
), merged AS (
    SELECT read_text(company) AS company, read_date(inv_date) AS inv_date,
        read_number(quantity) AS quantity, read_number(total_idr) AS total_idr,
        [
            read_text(cust_name), read_text(item_group), read_text(item_category), read_text(parent_code),
            read_text(parent_name), read_text(item_code), read_text(item_name)
        ] AS labels,
        [coalesce(cell, '') FOR cell IN [quantity, price_usd, total_usd, price_idr, total_idr, moving_avg_cost]]
            AS written,
        count(load_date) > 0 AS is_stored
    FROM (SELECT * FROM raw_sales UNION ALL BY NAME SELECT * FROM delivered)
    GROUP BY ALL
)
SELECT company, date_trunc('month', inv_date)::DATE AS month,
    count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS inserted_rows,
    coalesce(sum(quantity), 0)::DOUBLE AS quantity_sold, coalesce(sum(total_idr), 0)::DOUBLE AS revenue_idr
FROM merged
GROUP BY ALL
