-- uses: raw_columns, raw_cells
SELECT table_name, column_name,
    count(is_present) - count(cleaned) AS blank_cells,
    count(parsed) AS parsed_cells,
    count(cleaned) - count(parsed) AS junk_cells,
    min(parsed)::DOUBLE AS min_value,
    max(parsed)::DOUBLE AS max_value,
    coalesce(sum(parsed), 0)::DOUBLE AS total_value
FROM raw_columns
LEFT JOIN (
    SELECT *, true AS is_present, read_text(cell) AS cleaned,
        CASE WHEN column_name <> 'po_number' OR read_number(cell) % 1 = 0 THEN read_number(cell) END AS parsed
    FROM raw_cells
) USING (table_name, column_name)
WHERE kind = 'number'
GROUP BY ALL
