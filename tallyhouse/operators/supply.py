"""Reports that compare sales, purchases and inventory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import mean, or_zero, safe_divide, sum_or_zero
from tallyhouse.functions.months import month_number, month_start
from tallyhouse.operators.demand import PRODUCT_LINE_KEY
from tallyhouse.operators.frames import (
    filter_dated_rows,
    full_outer_join_all,
    summarize,
    union_all,
)
from tallyhouse.operators.inventory import latest_stock
from tallyhouse.operators.purchasing import open_order_quantities


def purchasing_review(
    forecast: DataFrame, purchases: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute each product line's shortfall: forecast demand in excess of its latest stock plus open orders."""
    aggregates = [
        summarize(
            forecast,
            PRODUCT_LINE_KEY,
            model_used=F.max("model_used"),
            forecast_quantity=F.sum("forecast_quantity"),
        ),
        summarize(
            latest_stock(inventory),
            PRODUCT_LINE_KEY,
            on_hand_qty=sum_or_zero("on_hand_qty"),
        ),
        open_order_quantities(purchases),
    ]
    shortfall = F.col("forecast_quantity") - (
        F.col("on_hand_qty") + F.col("open_order_qty")
    )
    return (
        full_outer_join_all(aggregates, PRODUCT_LINE_KEY)
        .filter("model_used IS NOT NULL")
        .withColumns(
            {name: or_zero(name) for name in ("on_hand_qty", "open_order_qty")}
        )
        .withColumn("shortfall_qty", F.greatest(shortfall, F.lit(0.0)))
    )


def monthly_flow(
    sales: DataFrame, purchases: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute sold, purchased and on-hand quantities and months of cover per product line and month."""
    keys = [*PRODUCT_LINE_KEY, "month"]
    aggregates = [
        summarize(
            filter_dated_rows(sales), keys, quantity_sold=sum_or_zero("quantity")
        ),
        summarize(
            filter_dated_rows(purchases),
            keys,
            purchase_quantity=sum_or_zero("quantity"),
        ),
        summarize(
            filter_dated_rows(inventory), keys, on_hand_qty=sum_or_zero("on_hand_qty")
        ),
    ]
    last_three_months = (
        Window.partitionBy(*PRODUCT_LINE_KEY)
        .orderBy(month_number("month"))
        .rangeBetween(-2, 0)
    )
    demand = F.col("avg_demand_3m")
    return (
        full_outer_join_all(aggregates, keys)
        .withColumns(
            {
                name: or_zero(name)
                for name in ("quantity_sold", "purchase_quantity", "on_hand_qty")
            }
        )
        .withColumn(
            "avg_demand_3m",
            safe_divide(F.sum("quantity_sold").over(last_three_months), F.lit(3)),
        )
        .withColumn(
            "months_of_cover", F.when(demand > 0, safe_divide("on_hand_qty", demand))
        )
    )


def margin_at_last_purchase_price(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute monthly margins, costing each sale at the item's latest daily mean purchase price as of the sale date.

    The as-of join is implemented as a union and a window to avoid a row explosion: both sides are aggregated
    per item and day and unioned, then the price is forward-filled. This leaves at most two rows per item and
    calendar day, regardless of transaction volume.
    """
    item_key = ["company", "item_code"]
    daily_prices = summarize(
        filter_dated_rows(purchases).filter("price_usd > 0").dropna(subset=item_key),
        [*item_key, F.col("doc_date").alias("day")],
        price=mean("price_usd"),
    )
    is_complete = F.isnotnull("quantity") & F.isnotnull("total_usd")
    daily_sales = summarize(
        filter_dated_rows(sales),
        [*item_key, F.col("inv_date").alias("day")],
        lines=F.count("*"),
        complete_lines=F.count_if(is_complete),
        quantity=F.sum(F.when(is_complete, F.col("quantity"))),
        revenue=F.sum(F.when(is_complete, F.col("total_usd"))),
    )
    purchases_first = Window.partitionBy(*item_key).orderBy("day", F.isnull("price"))
    as_of_window = purchases_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    costed_sales = (
        union_all([daily_sales, daily_prices])
        .withColumn("unit_cost", F.last("price", ignorenulls=True).over(as_of_window))
        .filter("lines IS NOT NULL")
    )
    has_cost = F.isnotnull("unit_cost")
    return summarize(
        costed_sales,
        ["company", month_start("day").alias("month")],
        invoice_lines=sum_or_zero("lines"),
        costed_lines=sum_or_zero(F.when(has_cost, F.col("complete_lines"))),
        revenue_usd=sum_or_zero(F.when(has_cost, F.col("revenue"))),
        purchase_cost_usd=sum_or_zero(F.col("quantity") * F.col("unit_cost")),
    ).withColumn(
        "margin_pct",
        safe_divide(F.col("revenue_usd") - F.col("purchase_cost_usd"), "revenue_usd"),
    )
