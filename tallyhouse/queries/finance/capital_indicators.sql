-- uses: capital_entries
SELECT grouping(company) = 1 AS is_group, company,
    min(sale_date) AS period_start, max(sale_date) AS period_end,
    coalesce(period_end - period_start + 1, 365) AS period_days,
    coalesce(sum(total_idr), 0)::DOUBLE AS revenue_idr,
    coalesce(sum(cost), 0)::DOUBLE AS cogs_idr,
    coalesce(sum(stock) / count(DISTINCT stock_month), 0) AS average_inventory_idr,
    coalesce(sum(outstanding) FILTER (ledger = 'AR'), 0)::DOUBLE AS total_ar_outstanding,
    coalesce(sum(outstanding) FILTER (ledger = 'AP'), 0)::DOUBLE AS total_ap_outstanding,
    coalesce(sum(outstanding) FILTER (ledger = 'AR' AND is_overdue), 0)::DOUBLE AS overdue_ar,
    coalesce(sum(outstanding) FILTER (ledger = 'AP' AND is_overdue), 0)::DOUBLE AS overdue_ap,
    coalesce(sum(outstanding) FILTER (ledger = 'AR' AND NOT is_overdue), 0)::DOUBLE AS current_or_future_ar,
    coalesce(sum(outstanding) FILTER (ledger = 'AP' AND NOT is_overdue), 0)::DOUBLE AS current_or_future_ap,
    total_ar_outstanding / nullif(revenue_idr, 0) * period_days AS dso_days,
    total_ap_outstanding / nullif(cogs_idr, 0) * period_days AS dpo_days,
    average_inventory_idr / nullif(cogs_idr, 0) * period_days AS dio_days,
    dio_days + dso_days - dpo_days AS cash_conversion_cycle_days
FROM capital_entries
GROUP BY ROLLUP (company)
