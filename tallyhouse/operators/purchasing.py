"""Purchase and supplier reports. An order line exported once as open and again as delivered is counted twice."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import mean, or_zero, safe_divide, sum_or_zero
from tallyhouse.functions.months import last_complete_month, month_ends, month_number
from tallyhouse.operators.frames import (
    with_shuffle_reuse,
    filter_dated_rows,
    null_safe_join,
    full_outer_join_all,
    summarize,
)
from tallyhouse.operators.ledgers import counterparty_balances
from tallyhouse.operators.ranking import top_n_per_group

ORDER_LINE_KEY = ("company", "po_number", "item_code", "doc_date")
# A line's current version sorts first by these columns (descending, nulls last), so a delivered line is never reopened.
VERSION_PRECEDENCE = (
    "actual_deliv_date",
    "load_date",
    "expected_deliv_date",
    "quantity",
    "price_usd",
    "card_name",
)
_SUPPLIER_PRODUCT_KEY = ("company", "card_name", "product_family", "product_line")

# Limits the rank error of approximate quantiles to 0.1% of the rows.
QUANTILE_ACCURACY = 1000


def supplier_product_summary(purchases: DataFrame) -> DataFrame:
    """Aggregate volume, price, lead time and delivery delays per company, supplier and product line."""
    return summarize(
        purchases,
        _SUPPLIER_PRODUCT_KEY,
        **_volume_and_price_aggs(),
        delivery_metric_records=F.count_if("has_actual_delivery_date"),
        avg_lead_time_days=mean("purchase_lead_time_days"),
        avg_delivery_delay_days=mean("delivery_delay_days"),
        late_delivery_count=F.count_if("is_late_delivery"),
    )


def price_trend(purchases: DataFrame) -> DataFrame:
    """Aggregate volume and unweighted mean price per company, order month and product line."""
    keys = ["company", "month", "product_family", "product_line"]
    return summarize(filter_dated_rows(purchases), keys, **_volume_and_price_aggs())


def late_delivery_categories(purchases: DataFrame) -> DataFrame:
    """Compute the late delivery count and the mean and max delay per company, supplier and product line."""
    return summarize(
        purchases.filter("is_late_delivery"),
        _SUPPLIER_PRODUCT_KEY,
        late_delivery_count=F.count("*"),
        avg_delay_days=mean("delivery_delay_days"),
        max_delay_days=F.max("delivery_delay_days"),
    )


def late_delivery_streaks(purchases: DataFrame, min_months: int = 2) -> DataFrame:
    """Find streaks of consecutive order months in which a supplier delivered a product family late.

    Uses gaps and islands: the month number minus the row number is constant within a streak and
    serves as its ID. The window sees one row per month, regardless of the supplier's order volume.
    """
    keys = ["company", "card_name", "product_family"]
    late_months = summarize(
        filter_dated_rows(purchases).filter("is_late_delivery"),
        [*keys, "month"],
        deliveries=F.count("*"),
        delay_days=F.sum("delivery_delay_days"),
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("month"))
    streaks = summarize(
        late_months.withColumn("streak", month_number("month") - row_number),
        [*keys, "streak"],
        first_month=F.min("month"),
        last_month=F.max("month"),
        streak_months=F.count("*"),
        late_delivery_count=F.sum("deliveries"),
        avg_delay_days=safe_divide(F.sum("delay_days"), F.sum("deliveries")),
    )
    return streaks.filter(F.col("streak_months") >= min_months).drop("streak")


def estimated_delivery_quantiles(purchases: DataFrame) -> DataFrame:
    """Estimate p50 and p90 lead time and p90 delay per supplier, using lines that have both metrics."""
    delivered_lines = purchases.dropna(
        subset=["purchase_lead_time_days", "delivery_delay_days"]
    )
    lead_time_quantiles = F.percentile_approx(
        "purchase_lead_time_days", [0.5, 0.9], QUANTILE_ACCURACY
    )
    return summarize(
        delivered_lines,
        ["card_name"],
        delivered_lines=F.count("*"),
        lead_time_p50=lead_time_quantiles[0].cast("double"),
        lead_time_p90=lead_time_quantiles[1].cast("double"),
        delay_p90=F.percentile_approx(
            "delivery_delay_days", 0.9, QUANTILE_ACCURACY
        ).cast("double"),
    )


def supplier_scorecard(purchases: DataFrame, payables: DataFrame) -> DataFrame:
    """Summarize spend, delivery reliability and open payables for every non-null supplier in either table."""
    keys = ["company", "card_name"]
    late_delivery_count = F.count_if("is_late_delivery")
    order_metrics = summarize(
        purchases.filter("card_name IS NOT NULL"),
        keys,
        po_lines=F.count("*"),
        spend_usd=F.sum(F.col("quantity") * F.col("price_usd")),
        late_delivery_count=late_delivery_count,
        late_rate=safe_divide(late_delivery_count, F.count("delivery_delay_days")),
        avg_lead_time_days=mean("purchase_lead_time_days"),
    )
    zero_fill_columns = (
        "po_lines",
        "spend_usd",
        "late_delivery_count",
        "outstanding",
        "overdue_amount",
    )
    return (
        full_outer_join_all([order_metrics, counterparty_balances(payables)], keys)
        .withColumns({name: or_zero(name) for name in zero_fill_columns})
        .withColumnRenamed("card_name", "supplier")
    )


def open_order_quantities(purchases: DataFrame) -> DataFrame:
    """Sum open order quantity per company and product line. An order line is open if none of its rows is delivered."""
    keys = ORDER_LINE_KEY
    versions = with_shuffle_reuse(
        summarize(
            purchases,
            [*keys, "product_line"],
            quantity=F.sum("quantity"),
            is_delivered=F.bool_or("has_actual_delivery_date"),
        )
    )
    open_lines = summarize(
        versions, keys, is_delivered=F.bool_or("is_delivered")
    ).filter("NOT is_delivered")
    open_versions = null_safe_join(versions, open_lines, keys, "left_semi")
    return summarize(
        open_versions,
        ["company", "product_line"],
        open_order_qty=sum_or_zero("quantity"),
    )


def open_order_backlog(versions: DataFrame, as_of: date) -> DataFrame:
    """Summarize undelivered and overdue order lines per supplier at each month end up to ``as_of``.

    ``versions`` holds purchase facts with their first ``load_date``. Lines are deduplicated to their current version,
    and those with a null key column are dropped. Lines that are open and overdue in the same months are
    pre-aggregated before being exploded into those months.
    """
    newest_first = [F.desc(name) for name in VERSION_PRECEDENCE]
    current_lines = top_n_per_group(
        versions.dropna(subset=list(ORDER_LINE_KEY)), ORDER_LINE_KEY, newest_first
    )
    interval_bounds = {
        "open_from": month_number("doc_date"),
        "open_until": F.least(
            month_number("actual_deliv_date") - 1, F.lit(last_complete_month(as_of))
        ),
        "overdue_from": month_number(F.date_add("expected_deliv_date", 1)),
    }
    interval_totals = summarize(
        current_lines.withColumns(interval_bounds).filter("open_from <= open_until"),
        ["company", "card_name", *interval_bounds],
        lines=F.count("*"),
        value=F.sum(F.col("quantity") * F.col("price_usd")),
        first_expected=F.min("expected_deliv_date"),
    )
    days_overdue = F.datediff("month_end", "first_expected")
    return summarize(
        interval_totals.withColumn(
            "month_end", F.explode(month_ends(F.col("open_from"), F.col("open_until")))
        ),
        ["company", "card_name", "month_end"],
        open_lines=sum_or_zero("lines"),
        overdue_lines=sum_or_zero(F.when(days_overdue > 0, F.col("lines"))),
        open_value_usd=sum_or_zero("value"),
        overdue_value_usd=sum_or_zero(F.when(days_overdue > 0, F.col("value"))),
        max_days_overdue=F.max(F.when(days_overdue > 0, days_overdue)),
    )


def _volume_and_price_aggs() -> dict[str, Column]:
    return {
        "purchase_quantity": sum_or_zero("quantity"),
        "avg_purchase_price_usd": mean("price_usd"),
        "po_lines": F.count("*"),
    }
