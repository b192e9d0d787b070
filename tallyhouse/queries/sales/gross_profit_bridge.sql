-- uses: fact_sales
WITH items AS (
    SELECT {company: company, product_line: product_line, item_code: item_code} AS item, year(inv_date) AS year,
        sum(quantity) AS q, sum(total_idr) AS r, sum(cogs_idr) AS c
    FROM fact_sales WHERE month IS NOT NULL AND gross_profit_idr IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT unnest(coalesce(new.item, old.item)), coalesce(new.year, old.year + 1) AS year,
        coalesce(new.r - new.c, 0) AS profit, coalesce(old.r - old.c, 0) AS old_profit,
        coalesce(new.q > 0 AND old.q > 0, false) AS continues,
        ((new.q - old.q) * (old.r - old.c))::DOUBLE / old.q AS volume,
        (new.r * old.q - new.q * old.r)::DOUBLE / old.q AS price,
        (new.q * old.c - new.c * old.q)::DOUBLE / old.q AS cost
    FROM items AS new FULL JOIN items AS old ON new.item IS NOT DISTINCT FROM old.item AND new.year = old.year + 1
)
SELECT company, product_line, year,
    sum(old_profit)::DOUBLE AS previous_profit_idr, sum(profit)::DOUBLE AS gross_profit_idr,
    sum(if(continues, volume, 0)::DECIMAL(38, 12))::DOUBLE AS volume_effect_idr,
    sum(if(continues, price, 0)::DECIMAL(38, 12))::DOUBLE AS price_effect_idr,
    sum(if(continues, cost, 0)::DECIMAL(38, 12))::DOUBLE AS cost_effect_idr,
    sum(if(continues, 0, profit - old_profit))::DOUBLE AS other_effect_idr
FROM paired
WHERE year > (SELECT min(year) FROM items) AND year <= (SELECT max(year) FROM items)
GROUP BY ALL
