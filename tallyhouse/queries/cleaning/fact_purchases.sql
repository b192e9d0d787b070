-- uses: purchase_lines
SELECT * EXCLUDE (written) FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM purchase_lines)
