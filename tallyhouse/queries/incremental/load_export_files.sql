-- uses: file_statuses
SELECT files.file_id, files.dataset, status,
    count(*) FILTER (len(fields) = len(names)) AS good_rows, count(position) - good_rows AS bad_rows
FROM file_statuses AS files
LEFT JOIN delivered_lines AS lines ON lines.file_id = files.file_id AND status = 'loaded' AND position > 1
GROUP BY files.file_id, files.dataset, status
