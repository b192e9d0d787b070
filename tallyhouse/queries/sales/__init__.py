"""Queries for sales and margins by product and customer."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import profit_bridge, sales, supply
from tallyhouse.operators.cleaning import parse_rows, with_derived_columns
from tallyhouse.operators.frames import to_output_types
from tallyhouse.plans.loading import load, load_all
from tallyhouse.sources.datasets import PURCHASES, SALES
from tallyhouse.sources.exports import read_export


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, cost, margin and customer count by company and month."""
    return to_output_types(sales.monthly_sales_summary(load(spark, data_dir, SALES)))


def monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, cost and margin by company, month and product line."""
    return to_output_types(sales.monthly_product_sales(load(spark, data_dir, SALES)))


def product_line_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's product lines by revenue and by volume, with margin and customer count."""
    return to_output_types(sales.product_line_performance(load(spark, data_dir, SALES)))


def customer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, volume and range of products purchased by company and customer."""
    return to_output_types(sales.customer_performance(load(spark, data_dir, SALES)))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group-wide revenue by month."""
    return to_output_types(sales.monthly_revenue_trend(load(spark, data_dir, SALES)))


def top_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product lines by group-wide revenue."""
    return to_output_types(sales.top_product_lines(load(spark, data_dir, SALES)))


def product_family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, volume and profit by product family at company and group level."""
    return to_output_types(sales.product_family_rollup(load(spark, data_dir, SALES)))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each company's revenue that comes from its largest customers."""
    return to_output_types(sales.customer_concentration(load(spark, data_dir, SALES)))


def sales_returns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product line's net revenue into gross sales and returns."""
    return to_output_types(sales.returns_summary(load(spark, data_dir, SALES)))


def compact_currency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's revenue with a compact dashboard label, such as 2.4B IDR."""
    return to_output_types(sales.customer_revenue_labels(load(spark, data_dir, SALES)))


def margin_at_last_purchase_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly margins at the latest purchase prices to cross-check the moving average cost."""
    tables = load_all(spark, data_dir, [SALES, PURCHASES])
    return to_output_types(
        supply.margin_at_last_purchase_price(tables[SALES], tables[PURCHASES])
    )


def approx_sales_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active customers and items without shuffling the sales rows."""
    sales_df = with_derived_columns(
        parse_rows(read_export(spark, data_dir, SALES), SALES), SALES
    )
    return to_output_types(sales.estimated_distinct_counts(sales_df))


def gross_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product line's yearly gross profit change into volume, selling price, cost and other effects."""
    return to_output_types(
        profit_bridge.gross_profit_bridge(load(spark, data_dir, SALES))
    )
