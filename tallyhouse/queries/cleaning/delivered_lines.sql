-- The lines with content of each delivered file, numbered from 1. Broken quoting gives null fields.
SELECT file_id, dataset, position,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM (
    SELECT file_id, dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM (
        SELECT file_id, dataset, [
            line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
            IF regexp_matches(line, '[^ \t]')
        ] AS lines
        FROM export_files
    )
)
