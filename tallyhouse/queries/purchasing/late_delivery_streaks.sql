-- uses: fact_purchases
WITH months AS (
    SELECT company, card_name, product_family, month, count(*) AS deliveries, sum(delivery_delay_days) AS delay,
        lag(month) OVER (PARTITION BY company, card_name, product_family ORDER BY month) AS previous
    FROM fact_purchases
    WHERE is_late_delivery AND month IS NOT NULL
    GROUP BY company, card_name, product_family, month
), runs AS (
    SELECT *,
        max(if(previous + INTERVAL 1 MONTH = month, NULL, month))
            OVER (PARTITION BY company, card_name, product_family ORDER BY month) AS first_month
    FROM months
)
SELECT company, card_name, product_family, first_month, max(month) AS last_month, count(*) AS streak_months,
    sum(deliveries)::BIGINT AS late_delivery_count, sum(delay) / sum(deliveries) AS avg_delay_days
FROM runs
GROUP BY ALL
HAVING count(*) >= 2
