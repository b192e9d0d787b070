-- uses: working_capital_kpis
SELECT unnest(range(1, 5)) AS place, unnest(['DSO', 'DPO', 'DIO', 'CCC']) AS metric,
    unnest([dso_days, dpo_days, dio_days, cash_conversion_cycle_days]) AS days
FROM working_capital_kpis
