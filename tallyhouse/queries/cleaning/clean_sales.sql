-- uses: fact_sales
SELECT * REPLACE (
    quantity::DOUBLE AS quantity, price_usd::DOUBLE AS price_usd, total_usd::DOUBLE AS total_usd,
    price_idr::DOUBLE AS price_idr, total_idr::DOUBLE AS total_idr, moving_avg_cost::DOUBLE AS moving_avg_cost,
    cogs_idr::DOUBLE AS cogs_idr, gross_profit_idr::DOUBLE AS gross_profit_idr
)
FROM fact_sales
