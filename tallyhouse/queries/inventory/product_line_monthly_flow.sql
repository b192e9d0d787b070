-- uses: fact_sales, fact_purchases, fact_inventory
WITH flows AS (
    SELECT company, product_line, month,
        coalesce(sum(sold), 0) AS sold, coalesce(sum(bought), 0) AS bought, coalesce(sum(held), 0) AS held
    FROM (
        SELECT company, product_line, month, quantity AS sold FROM fact_sales
        UNION ALL BY NAME SELECT company, product_line, month, quantity AS bought FROM fact_purchases
        UNION ALL BY NAME SELECT company, product_line, month, on_hand_qty AS held FROM fact_inventory
    )
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT company, product_line, month,
    sold::DOUBLE AS quantity_sold, bought::DOUBLE AS purchase_quantity, held::DOUBLE AS on_hand_qty,
    sum(sold) OVER (PARTITION BY company, product_line ORDER BY month RANGE INTERVAL 2 MONTH PRECEDING) / 3
        AS avg_demand_3m,
    CASE WHEN avg_demand_3m > 0 THEN held / avg_demand_3m END AS months_of_cover
FROM flows
