"""Sales reports. Returns are negative rows in the fact table, so all totals are net of returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.currency import format_compact_amount
from tallyhouse.functions.measures import (
    null_as_false,
    or_zero,
    safe_divide,
    sum_or_zero,
)
from tallyhouse.functions.months import month_number
from tallyhouse.operators.frames import (
    with_shuffle_reuse,
    filter_dated_rows,
    summarize,
    union_all,
)
from tallyhouse.operators.ranking import top_rows, with_dense_ranks, with_running_totals

MONTHLY_PRODUCT_KEY = ("company", "month", "product_family", "product_line")

# Maps each report column to the fact column it sums.
SUMMED_COLUMNS = {
    "quantity_sold": "quantity",
    "revenue_usd": "total_usd",
    "revenue_idr": "total_idr",
    "cogs_idr": "cogs_idr",
    "gross_profit_idr": "gross_profit_idr",
}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def sales_totals(*names: str) -> dict[str, Column]:
    """Return sum expressions for the named sales measures (all by default)."""
    return {name: sum_or_zero(SUMMED_COLUMNS[name]) for name in names or SUMMED_COLUMNS}


def monthly_sales_summary(sales: DataFrame) -> DataFrame:
    """Aggregate sales, cost, margin and distinct customers per company and month."""
    return summarize(
        filter_dated_rows(sales),
        ["company", "month"],
        **sales_totals(),
        customer_count=F.count_distinct("cust_name"),
        product_line_count=F.count_distinct("product_line"),
        invoice_line_count=F.count("*"),
    ).withColumns(_price_and_margin_metrics())


def monthly_product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate the additive measures of ``monthly_product_sales``. Also supports streaming DataFrames."""
    return summarize(
        filter_dated_rows(sales),
        MONTHLY_PRODUCT_KEY,
        **sales_totals(),
        invoice_count=F.count("*"),
    )


def monthly_product_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales, cost and margin per company, month and product line."""
    return monthly_product_totals(sales).withColumns(_price_and_margin_metrics())


def product_line_performance(sales: DataFrame) -> DataFrame:
    """Rank each company's product lines by all-time revenue and volume.

    Each sale is expanded into a period row with its amounts, and a customer row. Two ``count_distinct`` calls
    would be equivalent, but Spark reorders them in each branch of the ranking, which prevents shuffle reuse.
    Each period tracks 64 months in a bitmap, so a product line's amounts are not shuffled once per month.
    """
    keys = ["company", "product_family", "product_line"]
    period_columns = ["month", *SUMMED_COLUMNS.values()]
    null_value = F.lit(None)
    stack = F.stack(
        F.lit(2),
        null_value,
        *period_columns,
        "cust_name",
        *[null_value] * len(period_columns),
    )
    expanded_df = sales.withColumn("month", month_number("month")).select(
        *keys, stack.alias("cust_name", *period_columns)
    )
    period = F.expr("month DIV 64 AS period")
    month_bitmap = F.expr("bit_or(shiftleft(1L, month % 64))")
    product_line_metrics = summarize(
        summarize(
            expanded_df,
            [*keys, "cust_name", period],
            **sales_totals(),
            months=month_bitmap,
        ),
        keys,
        **{name: sum_or_zero(name) for name in SUMMED_COLUMNS},
        customer_count=F.count("cust_name"),
        active_months=sum_or_zero(F.bit_count("months")),
    ).withColumns(_price_and_margin_metrics())
    return with_dense_ranks(
        product_line_metrics,
        ["company"],
        revenue_rank="revenue_idr",
        quantity_rank="quantity_sold",
    )


def customer_performance(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, volume and distinct product lines per company and customer."""
    return summarize(
        sales,
        ["company", "cust_name"],
        **sales_totals("revenue_idr", "revenue_usd", "quantity_sold"),
        product_lines=F.count_distinct("product_line"),
        invoice_lines=F.count("*"),
    )


def monthly_revenue_trend(sales: DataFrame) -> DataFrame:
    """Sum revenue per month across all companies."""
    return summarize(filter_dated_rows(sales), ["month"], **sales_totals("revenue_idr"))


def top_product_lines(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top product lines by revenue across all companies, breaking ties by name."""
    product_line_revenue = summarize(
        sales, ["product_line"], **sales_totals("revenue_idr")
    )
    return top_rows(
        product_line_revenue, [-F.col("revenue_idr"), "product_line"], limit
    )


def customer_revenue_labels(sales: DataFrame) -> DataFrame:
    """Sum revenue per company and customer, and add a compact label for dashboards."""
    return _aggregate_customer_revenue(sales).withColumn(
        "label", format_compact_amount(F.col("revenue_idr"))
    )


def customer_concentration(sales: DataFrame) -> DataFrame:
    """Rank each company's non-null customers with positive revenue, largest first, and add their cumulative share."""
    customer_revenue = _aggregate_customer_revenue(sales).filter(
        "cust_name IS NOT NULL AND revenue_idr > 0"
    )
    running_totals = with_running_totals(
        customer_revenue,
        ["company"],
        [F.desc("revenue_idr"), F.asc("cust_name")],
        place=F.lit(1),
        revenue=F.col("revenue_idr"),
    )
    return running_totals.select(
        *customer_revenue.columns,
        "place",
        safe_divide("revenue_idr", "revenue_overall").alias("revenue_share"),
        safe_divide("revenue", "revenue_overall").alias("cumulative_share"),
    )


def returns_summary(sales: DataFrame) -> DataFrame:
    """Split net revenue into gross sales and returns per company and product line."""
    is_return = null_as_false((F.col("quantity") < 0) | (F.col("total_idr") < 0))
    return summarize(
        sales,
        ["company", "product_line"],
        invoice_lines=F.count("*"),
        return_lines=F.count_if(is_return),
        gross_revenue_idr=sum_or_zero(F.when(~is_return, F.col("total_idr"))),
        returned_idr=-sum_or_zero(F.when(is_return, F.col("total_idr"))),
        net_revenue_idr=sum_or_zero("total_idr"),
    ).withColumn("return_rate", safe_divide("returned_idr", "gross_revenue_idr"))


def product_family_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate sales per company and family, per company, per family and overall, with shares of total revenue.

    Sales are pre-aggregated per customer, so only those totals are replicated across the four grains.
    """
    measures = ("quantity_sold", "revenue_idr", "gross_profit_idr")
    customer_totals = summarize(
        sales, ["company", "product_family", "cust_name"], **sales_totals(*measures)
    )
    rollup_df = with_shuffle_reuse(
        summarize(
            _expand_grouping_sets(customer_totals, "product_family", "family"),
            ["grain", "company", "product_family"],
            **{name: sum_or_zero(name) for name in measures},
            customer_count=F.count_distinct("cust_name"),
        )
    )
    total_revenue = rollup_df.agg(
        F.max(F.when(F.col("grain") == "total", F.col("revenue_idr")))
    ).scalar()
    return rollup_df.withColumns(
        {
            "gross_margin_pct": safe_divide("gross_profit_idr", "revenue_idr"),
            "revenue_share": safe_divide("revenue_idr", total_revenue),
        }
    )


def estimated_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers and items per company and month, per company, per month and overall.

    One pass builds HyperLogLog sketches at the finest grain, and the other grains merge them. Duplicates
    don't affect distinct counts, so ``sales`` does not need to be deduplicated.
    """
    source_columns = {"customer_count": "cust_name", "item_count": "item_code"}
    sketches = summarize(
        filter_dated_rows(sales),
        ["company", "month"],
        **{
            name: F.hll_sketch_agg(column, SKETCH_PRECISION)
            for name, column in source_columns.items()
        },
    )
    return summarize(
        _expand_grouping_sets(sketches, "month", "month"),
        ["grain", "company", "month"],
        **{
            name: or_zero(F.hll_sketch_estimate(F.hll_union_agg(name)))
            for name in source_columns
        },
    )


def _aggregate_customer_revenue(sales: DataFrame) -> DataFrame:
    return summarize(sales, ["company", "cust_name"], **sales_totals("revenue_idr"))


def _price_and_margin_metrics() -> dict[str, Column]:
    return {
        "avg_selling_price_idr": safe_divide("revenue_idr", "quantity_sold"),
        "gross_margin_pct": safe_divide("gross_profit_idr", "revenue_idr"),
    }


def _expand_grouping_sets(df: DataFrame, dimension: str, label: str) -> DataFrame:
    """Replicate each row per grouping set (``grain``) of company and ``dimension``, nulling the rolled-up keys.

    Unlike ``cube``, this adds a placeholder row at the total grain, so empty input still produces a grand total.
    """
    expanded_df = df.select(
        F.expr(f"""stack(4,
            'company_{label}', company, {dimension},
            'company', company, NULL,
            '{label}', NULL, {dimension},
            'total', NULL, NULL) AS (grain, company, {dimension})"""),
        *df.drop("company", dimension).columns,
    )
    return union_all([expanded_df, df.sparkSession.sql("SELECT 'total' AS grain")])
