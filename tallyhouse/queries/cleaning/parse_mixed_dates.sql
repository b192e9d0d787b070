-- uses: raw_columns, raw_cells
SELECT cell AS raw_value,
    CASE
        WHEN parsed_date IS NULL THEN 'invalid'
        WHEN regexp_matches(cell, '\d[-/]\d') THEN 'text'
        ELSE 'serial'
    END AS kind,
    parsed_date, parsed_date - DATE '1899-12-30' AS day_serial, cell_count
FROM (
    SELECT cell, read_date(cell) AS parsed_date, count(*) AS cell_count
    FROM raw_cells JOIN raw_columns USING (table_name, column_name)
    WHERE kind = 'date' AND cell IS NOT NULL
    GROUP BY cell
)
