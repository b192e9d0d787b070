-- uses: sales_lines
SELECT load_date, count(*) AS records_checked,
    count(*) - count(inv_date) AS invalid_dates,
    count(*) FILTER (quantity < 0) AS negative_quantities,
    count(*) FILTER (usd_gap > 1 AND 50 * usd_gap > abs(quantity * price_usd)) AS usd_mismatches,
    count(*) FILTER (idr_gap > 1000 AND 50 * idr_gap > abs(quantity * price_idr)) AS idr_mismatches,
    min(inv_date) AS oldest_inv_date,
    if(invalid_dates + negative_quantities + usd_mismatches + idr_mismatches = 0, 'PASS', 'WARN') AS status
FROM (
    SELECT *, abs(total_usd - quantity * price_usd) AS usd_gap, abs(total_idr - quantity * price_idr) AS idr_gap
    FROM sales_lines
)
GROUP BY load_date
