-- uses: raw_columns, raw_cells
SELECT table_name, column_name,
    count(is_present) AS cell_count,
    count(is_present) - count(cell) AS null_cells,
    count(cell) - count(cleaned) AS blanked_cells,
    count(*) FILTER (cell <> cleaned) AS trimmed_cells,
    count(DISTINCT cell) AS distinct_before,
    count(DISTINCT cleaned) AS distinct_after
FROM raw_columns
LEFT JOIN (SELECT *, read_text(cell) AS cleaned, true AS is_present FROM raw_cells)
    USING (table_name, column_name)
WHERE kind = 'text'
GROUP BY ALL
