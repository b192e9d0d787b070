"""Inventory reports.

A *position* is the stock of a product line per company, warehouse and month. The export is not an audited
snapshot, so all rows in a month are included, regardless of their day.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import null_as_false, mean, sum_or_zero
from tallyhouse.operators.frames import (
    with_shuffle_reuse,
    filter_dated_rows,
    latest_month,
    summarize,
)
from tallyhouse.operators.ranking import (
    exact_percentiles,
    compare_to_percentile,
    top_rows,
    with_dense_ranks,
)

POSITION_KEY = ("company", "month", "product_family", "product_line", "warehouse")

HIGH_VALUE_FRACTION = Decimal("0.8")
LOW_QUANTITY_FRACTION = Decimal("0.2")

# Limits the rank error of approximate quantiles to 0.1% of the number of positions.
QUANTILE_ACCURACY = 1000


def stock_totals() -> dict[str, Column]:
    """Return aggregate expressions for total on-hand quantity and inventory value."""
    return {name: sum_or_zero(name) for name in ("on_hand_qty", "inventory_value_idr")}


def latest_stock(inventory: DataFrame) -> DataFrame:
    """Filter to the table's latest month. Spark pushes this filter down below deduplication."""
    return inventory.filter(F.col("month") == latest_month(inventory))


def monthly_inventory_summary(inventory: DataFrame) -> DataFrame:
    """Return all positions, flagged using two thresholds computed from the latest month across all companies.

    A position in any month is high-value if its value is at or above the 80th percentile. It is slow-moving if
    it is also in the latest month and its quantity is at or below the 20th percentile. The facts are scanned
    once: the latest month and both thresholds are derived from the aggregated positions.
    """
    positions = summarize(
        filter_dated_rows(inventory),
        POSITION_KEY,
        **stock_totals(),
        avg_map_cost=mean("map_cost"),
        item_count=F.count_distinct("item_code"),
        negative_inventory_lines=F.count_if("is_negative_inventory"),
        zero_inventory_lines=F.count_if("is_zero_inventory"),
        negative_value_lines=F.count_if("is_negative_value"),
    )
    positions = with_shuffle_reuse(positions)
    is_latest = F.col("month") == latest_month(positions)
    percentiles = exact_percentiles(
        # Null out other months, since Spark would push a filter down to the facts and scan them again.
        positions.select(
            *[F.when(is_latest, F.col(name)).alias(name) for name in stock_totals()]
        ),
        inventory_value_idr=HIGH_VALUE_FRACTION,
        on_hand_qty=LOW_QUANTITY_FRACTION,
    )
    is_high_value = (
        compare_to_percentile(
            F.col("inventory_value_idr"), F.col("limits.inventory_value_idr")
        )
        >= 0
    )
    is_low_quantity = (
        compare_to_percentile(F.col("on_hand_qty"), F.col("limits.on_hand_qty")) <= 0
    )
    return positions.withColumn(
        "limits", percentiles.select(F.struct("*")).scalar()
    ).select(
        *positions.columns,
        null_as_false(is_high_value).alias("is_high_value_inventory"),
        null_as_false(is_latest & is_high_value & is_low_quantity).alias(
            "is_slow_moving_indicator"
        ),
    )


def value_by_product_line(inventory: DataFrame) -> DataFrame:
    """Return the latest month's inventory value per product line, across all companies."""
    total_value = sum_or_zero("inventory_value_idr")
    return summarize(
        latest_stock(inventory), ["product_line"], inventory_value_idr=total_value
    )


def top_inventory_lines(inventory: DataFrame, count: int = 10) -> DataFrame:
    """Return the top product lines by inventory value in the latest month, breaking ties by name."""
    return top_rows(
        value_by_product_line(inventory),
        [-F.col("inventory_value_idr"), "product_line"],
        count,
    )


def largest_positions(inventory: DataFrame, count: int = 10) -> DataFrame:
    """Return the top positions by inventory value across all months, breaking ties by position key."""
    positions = summarize(filter_dated_rows(inventory), POSITION_KEY, **stock_totals())
    keys_nulls_last = [
        sort_expr for key in POSITION_KEY for sort_expr in (F.isnull(key), key)
    ]
    return top_rows(positions, [-F.col("inventory_value_idr"), *keys_nulls_last], count)


def warehouse_trend(inventory: DataFrame) -> DataFrame:
    """Return inventory value, rank, month-over-month change and top product line per warehouse and month.

    Rows are aggregated by product line and by item in a single pass. Item-level aggregates are identified by a
    null product line, which never occurs in the facts.
    """
    keys = ["warehouse", "month"]
    value = F.col("inventory_value_idr")
    stack_expr = F.expr(
        "stack(2, product_line, NULL, NULL, item_code) AS (product_line, item_code)"
    )
    stacked = filter_dated_rows(inventory).select(*keys, value, stack_expr)
    subtotals = summarize(
        stacked,
        [*keys, "product_line", "item_code"],
        inventory_value_idr=sum_or_zero(value),
    )
    is_line_total = F.isnotnull("product_line")
    warehouse_totals = summarize(
        subtotals,
        keys,
        inventory_value_idr=sum_or_zero(F.when(is_line_total, value)),
        item_count=F.count("item_code"),
        top_product_line=F.min(F.when(is_line_total, F.struct(-value, "product_line")))[
            "product_line"
        ],
    )
    warehouse_window = Window.partitionBy("warehouse").orderBy("month")
    is_consecutive_month = F.lag("month").over(warehouse_window) == F.add_months(
        "month", -1
    )
    return with_dense_ranks(
        warehouse_totals, ["month"], value_rank="inventory_value_idr"
    ).select(
        *keys,
        value,
        "item_count",
        "value_rank",
        F.when(is_consecutive_month, value - F.lag(value).over(warehouse_window)).alias(
            "value_change_idr"
        ),
        "top_product_line",
    )


def estimated_thresholds(inventory: DataFrame) -> DataFrame:
    """Estimate the high-value and low-quantity thresholds for each month, to track drift."""

    def estimate_quantile(measure: str, fraction: Decimal) -> Column:
        return F.percentile_approx(
            F.col(measure).cast("double"), float(fraction), QUANTILE_ACCURACY
        )

    return summarize(
        summarize(filter_dated_rows(inventory), POSITION_KEY, **stock_totals()),
        ["month"],
        position_count=F.count("*"),
        high_value_threshold=estimate_quantile(
            "inventory_value_idr", HIGH_VALUE_FRACTION
        ),
        low_quantity_threshold=estimate_quantile("on_hand_qty", LOW_QUANTITY_FRACTION),
    )
