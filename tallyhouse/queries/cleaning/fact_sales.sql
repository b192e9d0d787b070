-- uses: sales_lines
SELECT * EXCLUDE (written) FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM sales_lines)
