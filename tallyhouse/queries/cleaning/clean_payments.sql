-- uses: fact_payments
SELECT * REPLACE (amount::DOUBLE AS amount) FROM fact_payments
