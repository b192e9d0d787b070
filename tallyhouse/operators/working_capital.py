"""Working capital KPIs: days sales outstanding (DSO), days payable outstanding (DPO) and days inventory outstanding (DIO).

Each divides a balance by the related flow (revenue or COGS) and multiplies by the days in the sales period. The
cash conversion cycle is DIO + DSO - DPO.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import mean, or_zero, safe_divide, sum_or_zero
from tallyhouse.operators.frames import (
    filter_dated_rows,
    full_outer_join_all,
    summarize,
)
from tallyhouse.operators.ledgers import counterparty_balances
from tallyhouse.operators.sales import sales_totals

DEFAULT_PERIOD_DAYS = 365

# Caveat published with the indicators.
ASSUMPTION = (
    "AR/AP are aging snapshot balances; DIO is an approximate indicator from available inventory "
    "movement/value records; COGS is estimated from moving average cost."
)

# Dashboard headline metrics as (indicator column, label, unit).
HEADLINE_METRICS = (
    ("revenue_idr", "Revenue IDR", "IDR"),
    ("cogs_idr", "Estimated COGS IDR", "IDR"),
    ("total_ar_outstanding", "Total AR Outstanding", "IDR"),
    ("total_ap_outstanding", "Total AP Outstanding", "IDR"),
    ("overdue_ar", "Overdue AR", "IDR"),
    ("overdue_ap", "Overdue AP", "IDR"),
    ("dso_days", "DSO Estimate", "Days"),
    ("dpo_days", "DPO Estimate", "Days"),
    ("dio_days", "DIO Estimate", "Days"),
    ("cash_conversion_cycle_days", "Cash Conversion Cycle", "Days"),
)

# Columns of the indicators measured in days, keyed by abbreviation.
DAY_INDICATORS = {
    "DSO": "dso_days",
    "DPO": "dpo_days",
    "DIO": "dio_days",
    "CCC": "cash_conversion_cycle_days",
}

_AMOUNTS = (
    "revenue_idr",
    "cogs_idr",
    "average_inventory_idr",
    "total_ar_outstanding",
    "total_ap_outstanding",
)
_BALANCE_BREAKDOWN_COLUMNS = (
    "overdue_ar",
    "overdue_ap",
    "current_or_future_ar",
    "current_or_future_ap",
)


def group_indicators(
    sales: DataFrame, inventory: DataFrame, receivables: DataFrame, payables: DataFrame
) -> DataFrame:
    """Return a single row of indicators aggregated across all companies."""
    return _compute_indicators(sales, inventory, receivables, payables, keys=[]).select(
        "period_start",
        "period_end",
        "period_days",
        *_AMOUNTS,
        *_BALANCE_BREAKDOWN_COLUMNS,
        *DAY_INDICATORS.values(),
        F.lit(ASSUMPTION).alias("assumption"),
    )


def company_indicators(
    sales: DataFrame, inventory: DataFrame, receivables: DataFrame, payables: DataFrame
) -> DataFrame:
    """Compute indicators for each company found in any input table, using that company's sales period."""
    indicators = _compute_indicators(
        sales, inventory, receivables, payables, keys=["company"]
    )
    return indicators.select(
        "company", "period_days", *_AMOUNTS, *DAY_INDICATORS.values()
    )


def executive_summary(indicators: DataFrame, value_type: str = "double") -> DataFrame:
    """Unpivot the headline metrics from ``group_indicators`` into (metric, value, unit) rows."""
    stack_args = ", ".join(
        f"'{label}', try_cast({column} AS {value_type}), '{unit}'"
        for column, label, unit in HEADLINE_METRICS
    )
    return indicators.selectExpr(
        f"stack({len(HEADLINE_METRICS)}, {stack_args}) AS (metric, value, unit)"
    )


def day_indicators(indicators: DataFrame) -> DataFrame:
    """Unpivot DSO, DPO, DIO and CCC from ``group_indicators`` into four rows, in that order."""
    numbered = enumerate(DAY_INDICATORS.items(), start=1)
    stack_args = ", ".join(
        f"{position}, '{metric}', {column}" for position, (metric, column) in numbered
    )
    return indicators.selectExpr(
        f"stack({len(DAY_INDICATORS)}, {stack_args}) AS (place, metric, days)"
    )


def customer_credit_exposure(sales: DataFrame, receivables: DataFrame) -> DataFrame:
    """Return revenue, outstanding and overdue balances, and DSO for each named customer."""
    customer_sales = summarize(
        sales.filter("cust_name IS NOT NULL"),
        ["company", F.col("cust_name").alias("customer")],
        **sales_totals("revenue_idr"),
        last_sale_date=F.max("inv_date"),
    )
    customer_balances = counterparty_balances(receivables).withColumnRenamed(
        "card_name", "customer"
    )
    period_days = sales.agg(_period_days(F.min("inv_date"), F.max("inv_date"))).scalar()
    dso_days = F.when(
        F.col("revenue_idr") > 0,
        safe_divide("outstanding", "revenue_idr") * period_days,
    )
    return (
        full_outer_join_all(
            [customer_sales, customer_balances], ["company", "customer"]
        )
        .withColumns(
            {
                name: or_zero(name)
                for name in ("revenue_idr", "outstanding", "overdue_amount")
            }
        )
        .withColumn("dso_days", dso_days)
    )


def _compute_indicators(
    sales: DataFrame,
    inventory: DataFrame,
    receivables: DataFrame,
    payables: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    monthly_stock = summarize(
        filter_dated_rows(inventory),
        [*keys, "month"],
        value=sum_or_zero("inventory_value_idr"),
    )
    period_aggs = {"period_start": F.min("inv_date"), "period_end": F.max("inv_date")}
    aggregates = [
        summarize(
            sales, keys, **period_aggs, **sales_totals("revenue_idr", "cogs_idr")
        ),
        summarize(monthly_stock, keys, average_inventory_idr=mean("value")),
        summarize(receivables, keys, **_balance_aggs("ar")),
        summarize(payables, keys, **_balance_aggs("ap")),
    ]
    period_days = _period_days(F.col("period_start"), F.col("period_end"))
    dso = safe_divide("total_ar_outstanding", "revenue_idr") * period_days
    dpo = safe_divide("total_ap_outstanding", "cogs_idr") * period_days
    dio = safe_divide("average_inventory_idr", "cogs_idr") * period_days
    return (
        full_outer_join_all(aggregates, keys)
        .withColumns(
            {name: or_zero(name) for name in _AMOUNTS + _BALANCE_BREAKDOWN_COLUMNS}
        )
        .withColumns(
            {
                "period_days": period_days,
                "dso_days": dso,
                "dpo_days": dpo,
                "dio_days": dio,
                "cash_conversion_cycle_days": dio + dso - dpo,
            }
        )
    )


def _balance_aggs(ledger: str) -> dict[str, Column]:
    return {
        f"total_{ledger}_outstanding": sum_or_zero("outstanding"),
        f"overdue_{ledger}": sum_or_zero("overdue_amount"),
        f"current_or_future_{ledger}": sum_or_zero("current_or_future_amount"),
    }


def _period_days(start_date: Column, end_date: Column) -> Column:
    return F.coalesce(F.datediff(end_date, start_date) + 1, F.lit(DEFAULT_PERIOD_DAYS))
