-- uses: demand_history
WITH series AS (
    SELECT company, product_line, max(month) AS last_month, count(*) AS training_months,
        greatest(avg(quantity_sold) FILTER (is_recent), 0) AS level,
        1.96 * stddev_pop(quantity_sold) FILTER (is_recent) AS margin
    FROM (SELECT *, month + INTERVAL 3 MONTH > max(month) OVER () AS is_recent FROM demand_history)
    GROUP BY ALL
)
SELECT company, product_line, (last_month + to_months(unnest([1, 2, 3])))::DATE AS forecast_month,
    level AS forecast_quantity, greatest(level - margin, 0) AS lower_bound, level + margin AS upper_bound,
    'trailing_3_month_average' AS model_used, training_months
FROM series
