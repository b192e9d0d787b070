"""Build monthly demand time series and select which ones to forecast.

Each series is a single row with its monthly values in an array. Sales are aggregated by month before they are
collected, so the array size is bounded by the number of months, regardless of the number of invoice lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import or_zero, sum_or_zero
from tallyhouse.functions.months import month_number, month_from_number
from tallyhouse.operators.frames import (
    filter_dated_rows,
    null_safe_join,
    latest_month,
    summarize,
    union_all,
)
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.sales import sales_totals

PRODUCT_LINE_KEY = ("company", "product_line")
ITEM_KEY = ("company", "item_code")
TOP_LINES = 5

_RANK_MEASURES = {"revenue_place": "revenue_idr", "quantity_place": "quantity_sold"}


def demand_series(
    sales: DataFrame, keys: Sequence[str] = PRODUCT_LINE_KEY, held_out_months: int = 0
) -> DataFrame:
    """Return one row per series, with ``revenue_idr`` and ``quantity_sold`` summed over its history.

    ``history`` holds the quantity for each month from ``first_month`` through ``last_month`` (month
    numbers), with nulls for missing months. All series end in the same month: the table's latest month minus
    ``held_out_months``. ``held_out`` lists the holdout months with their quantities.
    """
    totals = sales_totals(*_RANK_MEASURES.values())
    return _build_series(
        summarize(filter_dated_rows(sales), [*keys, "month"], **totals),
        keys,
        latest_month(sales),
        held_out_months,
    )


def demand_series_from_monthly(
    monthly: DataFrame, keys: Sequence[str] = PRODUCT_LINE_KEY, held_out_months: int = 0
) -> DataFrame:
    """Build ``demand_series`` from sales pre-aggregated by ``month`` and ``keys``, or at a finer grain."""
    totals = {name: sum_or_zero(name) for name in _RANK_MEASURES.values()}
    return _build_series(
        summarize(filter_dated_rows(monthly), [*keys, "month"], **totals),
        keys,
        latest_month(monthly),
        held_out_months,
    )


def demand_history(
    sales: DataFrame, keys: Sequence[str] = PRODUCT_LINE_KEY
) -> DataFrame:
    """Return one row per series and month. Months without sales are zero-filled and flagged with ``is_filled``."""
    exploded = demand_series(sales, keys).select(
        "*", F.posexplode("history").alias("offset", "quantity")
    )
    return exploded.select(
        *keys,
        month_from_number(F.col("first_month") + F.col("offset")).alias("month"),
        or_zero("quantity").alias("quantity_sold"),
        F.isnull("quantity").alias("is_filled"),
    )


def select_top_lines(product_lines: DataFrame, count: int = TOP_LINES) -> DataFrame:
    """Select the product lines in each company's top ``count`` by revenue or by quantity, breaking ties by name."""
    return union_all(
        top_n_per_group(
            product_lines, ["company"], [F.desc(measure), F.asc("product_line")], count
        )
        for measure in _RANK_MEASURES.values()
    ).distinct()


def forecast_selection(sales: DataFrame, count: int = TOP_LINES) -> DataFrame:
    """Return the product lines from ``select_top_lines`` with their revenue and quantity ranks within the company.

    A rank is the number of lines that sort at or before the selected line. Each line is compared with at most
    ``2 * count`` selected lines, which avoids a full sort.
    """
    line_totals = summarize(
        filter_dated_rows(sales),
        PRODUCT_LINE_KEY,
        **sales_totals(*_RANK_MEASURES.values()),
    )
    peers = line_totals.select(
        "company", F.struct("product_line", *_RANK_MEASURES.values()).alias("rival")
    )

    def rank_by(measure: str) -> Column:
        diff = F.col(f"rival.{measure}") - F.col(measure)
        return F.count_if(
            (diff > 0)
            | (diff == 0) & (F.col("rival.product_line") <= F.col("product_line"))
        )

    return summarize(
        null_safe_join(
            peers, select_top_lines(line_totals, count), ["company"], "inner"
        ),
        line_totals.columns,
        **{name: rank_by(measure) for name, measure in _RANK_MEASURES.items()},
    )


def _build_series(
    totals: DataFrame, keys: Sequence[str], max_month: Column, held_out_months: int
) -> DataFrame:
    monthly = totals.withColumns(
        {
            "month": month_number("month"),
            "last_month": month_number(max_month) - held_out_months,
        }
    )
    is_training = F.col("month") <= F.col("last_month")
    entry = F.struct("month", "quantity_sold")
    series = summarize(
        monthly,
        keys,
        **{
            name: sum_or_zero(F.when(is_training, F.col(name)))
            for name in ("revenue_idr", "quantity_sold")
        },
        first_month=F.min("month"),
        last_month=F.max("last_month"),
        history=F.sort_array(F.collect_list(F.when(is_training, entry))),
        held_out=F.sort_array(F.collect_list(F.when(~is_training, entry))),
    )
    padded_history = _pad_missing_months(F.col("history"), F.col("last_month"))
    return series.filter("first_month <= last_month").withColumn(
        "history", padded_history
    )


def _pad_missing_months(entries: Column, last_month: Column) -> Column:
    """Convert ascending (month, quantity) entries to quantities through ``last_month``, padding gaps with nulls."""

    def pad_entry(entry: Column, next_entry: Column) -> Column:
        gap = F.coalesce(next_entry["month"], last_month + 1) - entry["month"] - 1
        return F.concat(
            F.array(entry["quantity_sold"]), F.array_repeat(F.lit(None), gap)
        )

    return F.flatten(
        F.zip_with(entries, F.slice(entries, 2, F.size(entries)), pad_entry)
    )
