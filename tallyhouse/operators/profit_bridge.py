"""Year-over-year gross profit variance analysis by product line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import safe_divide, sum_or_zero
from tallyhouse.operators.frames import (
    with_shuffle_reuse,
    filter_dated_rows,
    summarize,
    union_all,
)

# Maps each yearly item total to its source fact column.
_SUM_COLUMNS = {
    "quantity": "quantity",
    "revenue": "total_idr",
    "cost": "cogs_idr",
    "profit": "gross_profit_idr",
}


def gross_profit_bridge(sales: DataFrame) -> DataFrame:
    """Decompose the change in gross profit into four effects per company, product line and year after the first.

    For items with positive volume in both years, the volume effect uses the prior year's margin, and the price and
    cost effects use the current year's volume. New, discontinued and net returned items go to ``other_effect_idr``.
    Lines without a date, quantity, revenue or cost are excluded.
    """
    valid_sales = (
        filter_dated_rows(sales)
        .filter("gross_profit_idr IS NOT NULL")
        .withColumn("year", F.year("inv_date"))
    )
    item_keys = ["company", "product_line", "item_code"]
    yearly_totals = with_shuffle_reuse(
        summarize(
            valid_sales,
            [*item_keys, "year"],
            **{name: sum_or_zero(column) for name, column in _SUM_COLUMNS.items()},
        )
    )
    current_year_df = yearly_totals.withColumn("change", F.col("profit"))
    prior_columns = [F.col(name).alias(f"old_{name}") for name in _SUM_COLUMNS]
    prior_year_df = yearly_totals.select(
        *item_keys,
        (F.col("year") + 1).alias("year"),
        *prior_columns,
        (-F.col("profit")).alias("change"),
    )
    measures = [*_SUM_COLUMNS, *[f"old_{name}" for name in _SUM_COLUMNS], "change"]
    year_over_year_df = summarize(
        union_all([current_year_df, prior_year_df]),
        [*item_keys, "year"],
        **{name: sum_or_zero(name) for name in measures},
    )

    is_continuing_item = (F.col("quantity") > 0) & (F.col("old_quantity") > 0)
    bridge = summarize(
        year_over_year_df,
        ["company", "product_line", "year"],
        previous_profit_idr=sum_or_zero("old_profit"),
        gross_profit_idr=sum_or_zero("profit"),
        volume_effect_idr=sum_or_zero(
            F.when(
                is_continuing_item,
                0 - _volume_adjusted_change("old_profit", "old_profit"),
            )
        ),
        price_effect_idr=sum_or_zero(
            F.when(
                is_continuing_item, _volume_adjusted_change("revenue", "old_revenue")
            )
        ),
        cost_effect_idr=sum_or_zero(
            F.when(is_continuing_item, 0 - _volume_adjusted_change("cost", "old_cost"))
        ),
        other_effect_idr=sum_or_zero(F.when(~is_continuing_item, F.col("change"))),
        # A filter on the grouping key would be pushed below the shared aggregation, making each branch recompute it.
        own_year=F.max("year"),
    )
    year_range = yearly_totals.agg(
        F.struct(F.min("year").alias("first"), F.max("year").alias("last"))
    ).scalar()
    is_in_range = (F.col("own_year") > year_range["first"]) & (
        F.col("own_year") <= year_range["last"]
    )
    return bridge.filter(is_in_range).drop("own_year")


def _volume_adjusted_change(amount_column: str, prior_amount_column: str) -> Column:
    """Return an amount minus the prior year's amount scaled to the current year's quantity.

    Subtracts in decimal arithmetic before a single division, so an unchanged price gives exactly zero. Falls back
    to doubles only for amounts that overflow the decimal types.
    """

    def cross_multiplied_difference(amount_type: str, quantity_type: str) -> Column:
        current, prior = (
            F.col(name).try_cast(amount_type)
            for name in (amount_column, prior_amount_column)
        )
        return current * F.col("old_quantity").try_cast(quantity_type) - prior * F.col(
            "quantity"
        ).try_cast(quantity_type)

    difference = F.coalesce(
        cross_multiplied_difference("decimal(22,8)", "decimal(14,4)").cast("double"),
        cross_multiplied_difference("double", "double"),
    )
    return safe_divide(difference, "old_quantity")
