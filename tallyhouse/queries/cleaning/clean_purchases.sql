-- uses: fact_purchases
SELECT * REPLACE (
    quantity::DOUBLE AS quantity, doc_price::DOUBLE AS doc_price, doc_rate::DOUBLE AS doc_rate,
    exc_rate::DOUBLE AS exc_rate, price_usd::DOUBLE AS price_usd
)
FROM fact_purchases
