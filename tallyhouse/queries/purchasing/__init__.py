"""Queries for purchase volumes, prices and supplier delivery performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import purchasing
from tallyhouse.operators.cleaning import deduplicate_by_first_arrival
from tallyhouse.operators.frames import to_output_types
from tallyhouse.plans.loading import load, load_all
from tallyhouse.sources.datasets import AP, PURCHASES
from tallyhouse.sources.exports import read_export


def purchase_supplier_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchase volume, price, lead time and late deliveries by supplier and product line."""
    return to_output_types(
        purchasing.supplier_product_summary(load(spark, data_dir, PURCHASES))
    )


def purchase_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase volume and average price by company, month and product line."""
    return to_output_types(purchasing.price_trend(load(spark, data_dir, PURCHASES)))


def late_delivery_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and length of delivery delays by supplier and product line."""
    return to_output_types(
        purchasing.late_delivery_categories(load(spark, data_dir, PURCHASES))
    )


def late_delivery_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive months with late deliveries per supplier and product family."""
    return to_output_types(
        purchasing.late_delivery_streaks(load(spark, data_dir, PURCHASES))
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lead time and delay quantiles per supplier to show typical and tail values that averages hide."""
    return to_output_types(
        purchasing.estimated_delivery_quantiles(load(spark, data_dir, PURCHASES))
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend, delivery reliability and open payables by supplier."""
    tables = load_all(spark, data_dir, [PURCHASES, AP])
    return to_output_types(purchasing.supplier_scorecard(tables[PURCHASES], tables[AP]))


def open_order_backlog(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Return each supplier's month-end backlog of open and overdue order lines, which late delivery reports omit."""
    order_versions_df = deduplicate_by_first_arrival(
        read_export(spark, data_dir, PURCHASES), PURCHASES
    )
    return to_output_types(purchasing.open_order_backlog(order_versions_df, as_of))
