-- uses: fact_sales
SELECT company, inv_date, cust_name, item_code, quantity::DOUBLE AS quantity, total_idr::DOUBLE AS total_idr,
    concat_ws(',',
        if(inv_date IS NULL, 'missing_date', NULL),
        if(quantity < 0 OR total_usd < 0 OR total_idr < 0, 'negative_value', NULL),
        if(count(*) OVER same_key > 1, 'duplicate_key', NULL),
        if(usd_gap > 1 AND 50 * usd_gap > abs(quantity * price_usd), 'usd_mismatch', NULL),
        if(idr_gap > 1000 AND 50 * idr_gap > abs(quantity * price_idr), 'idr_mismatch', NULL)
    ) AS reasons
FROM (
    SELECT *, abs(total_usd - quantity * price_usd) AS usd_gap, abs(total_idr - quantity * price_idr) AS idr_gap
    FROM fact_sales
)
WINDOW same_key AS (PARTITION BY company, inv_date, cust_name, item_code, quantity, total_idr)
QUALIFY reasons <> ''
