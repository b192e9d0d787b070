-- uses: working_capital_kpis
SELECT metric, value, if(metric SIMILAR TO 'D.O Estimate|Cash.*', 'Days', 'IDR') AS unit
FROM (
    SELECT revenue_idr AS "Revenue IDR", cogs_idr AS "Estimated COGS IDR",
        total_ar_outstanding AS "Total AR Outstanding", total_ap_outstanding AS "Total AP Outstanding",
        overdue_ar AS "Overdue AR", overdue_ap AS "Overdue AP",
        dso_days AS "DSO Estimate", dpo_days AS "DPO Estimate", dio_days AS "DIO Estimate",
        cash_conversion_cycle_days AS "Cash Conversion Cycle"
    FROM working_capital_kpis
) UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
