-- uses: delivered_lines
SELECT file_id, dataset, fields AS headers, [
    CASE name
        WHEN 'avgcost' THEN 'avg_cost'
        WHEN 'mapcost' THEN 'map_cost'
        WHEN 'oustanding' THEN 'outstanding'
        WHEN 'ponumber' THEN 'po_number'
        ELSE name
    END
    FOR name IN [
        lower(trim(
            regexp_replace(regexp_replace(field, '([a-z0-9])([A-Z])', '\1_\2', 'g'), '[^A-Za-z0-9]+', '_', 'g'),
            '_'
        ))
        FOR field IN fields
    ]
] AS names
FROM delivered_lines
WHERE position = 1 AND fields IS NOT NULL
