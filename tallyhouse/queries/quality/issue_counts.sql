-- uses: null_counts
-- Every check with its table, the rows checked, the issues found and its description.
WITH key_sizes AS (
    SELECT 'fact_sales' AS table_name, count(*) AS size
    FROM fact_sales GROUP BY company, inv_date, cust_name, item_code, quantity, total_idr
    UNION ALL SELECT 'fact_purchases', count(*) FROM fact_purchases GROUP BY company, po_number, item_code, doc_date
    UNION ALL
    SELECT 'fact_inventory', count(*) FROM fact_inventory GROUP BY company, movement_date, item_code, warehouse
    UNION ALL
    SELECT 'fact_' || lower(ledger), count(*) FROM fact_ledgers GROUP BY ledger, company, inv_number, card_name
    UNION ALL SELECT 'dim_product', count(*) FROM clean_products GROUP BY company, item_code
), key_names (table_name, names) AS (
    VALUES
        ('fact_sales', 'company, inv_date, cust_name, item_code, quantity, total_idr'),
        ('fact_purchases', 'company, po_number, item_code, doc_date'),
        ('fact_inventory', 'company, movement_date, item_code, warehouse'),
        ('fact_ar', 'company, inv_number, card_name'),
        ('fact_ap', 'company, inv_number, card_name'),
        ('dim_product', 'company, item_code')
), negatives AS (
    FROM (
        SELECT 'fact_sales' AS table_name, count(if(COLUMNS(['quantity', 'total_usd', 'total_idr']) < 0, 1, NULL))
        FROM fact_sales
        UNION ALL BY NAME
        SELECT 'fact_purchases' AS table_name, count(if(COLUMNS(['quantity', 'price_usd']) < 0, 1, NULL))
        FROM fact_purchases
        UNION ALL BY NAME
        SELECT 'fact_inventory' AS table_name, count(if(COLUMNS(['on_hand_qty', 'inventory_value_idr']) < 0, 1, NULL))
        FROM fact_inventory
        UNION ALL BY NAME
        SELECT 'fact_ar' AS table_name, count(if(COLUMNS(['doc_total', 'paid_to_date', 'outstanding']) < 0, 1, NULL))
        FROM clean_ar
        UNION ALL BY NAME
        SELECT 'fact_ap' AS table_name, count(if(COLUMNS(['doc_total', 'paid_to_date', 'outstanding']) < 0, 1, NULL))
        FROM clean_ap
    ) UNPIVOT (issues FOR column_name IN (* EXCLUDE (table_name)))
), comparisons AS (
    SELECT 'fact_sales' AS table_name, 'total_usd' AS column_name, total_usd AS actual,
        quantity * price_usd AS expected, 1 AS allowance
    FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'total_idr', total_idr, quantity * price_idr, 1000 FROM fact_sales
    UNION ALL
    SELECT 'fact_' || lower(ledger), 'outstanding', outstanding, doc_total - paid_to_date, 1000 FROM fact_ledgers
), formulas (column_name, check_name, formula) AS (
    VALUES
        ('total_usd', 'sales_total_usd_reconciliation', 'quantity * price_usd'),
        ('total_idr', 'sales_total_idr_reconciliation', 'quantity * price_idr'),
        ('outstanding', 'outstanding_reconciliation', 'doc_total - paid_to_date')
)
SELECT table_name, 'missing_values:' || column_name AS check_name, records, issues,
    issues || ' missing values in ' || column_name AS details
FROM null_counts
WHERE issues > 0
UNION ALL
SELECT table_name, 'invalid_or_missing_date:' || column_name, records, issues,
    'Null dates after parsing in ' || column_name
FROM null_counts
WHERE column_name SIMILAR TO '(inv|inv_due|doc|expected_deliv|actual_deliv|movement)_date'
UNION ALL
SELECT table_name, 'negative_values:' || column_name, records, negatives.issues, 'Negative values in ' || column_name
FROM negatives JOIN null_counts USING (table_name, column_name)
UNION ALL
SELECT table_name, 'duplicate_key_check', coalesce(sum(size), 0), coalesce(sum(size) FILTER (size > 1), 0),
    'Duplicate rows on keys: ' || names
FROM key_names LEFT JOIN key_sizes USING (table_name)
GROUP BY table_name, names
UNION ALL
SELECT table_name, check_name, records,
    count(*) FILTER (abs(actual - expected) > allowance AND 50 * abs(actual - expected) > abs(expected)),
    column_name || ' should approximately equal ' || formula
FROM formulas JOIN null_counts USING (column_name) LEFT JOIN comparisons USING (table_name, column_name)
GROUP BY table_name, check_name, records, column_name, formula
