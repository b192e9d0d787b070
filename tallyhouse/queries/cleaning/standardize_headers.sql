-- uses: delivered_headers
SELECT dataset, source_header, column_name, count(DISTINCT file_id) AS file_count
FROM (SELECT file_id, dataset, unnest(headers) AS source_header, unnest(names) AS column_name FROM delivered_headers)
GROUP BY ALL
