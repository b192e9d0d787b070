"""Queries for inventory location, valuation and stock cover."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import inventory, supply
from tallyhouse.operators.frames import to_output_types
from tallyhouse.plans.loading import load, load_all
from tallyhouse.sources.datasets import INVENTORY, PURCHASES, SALES


def monthly_inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly inventory by product line and warehouse, with high-value and slow-moving flags."""
    return to_output_types(
        inventory.monthly_inventory_summary(load(spark, data_dir, INVENTORY))
    )


def inventory_value_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory value by product line for the latest month."""
    return to_output_types(
        inventory.value_by_product_line(load(spark, data_dir, INVENTORY))
    )


def top_inventory_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product lines by inventory value in the latest month."""
    return to_output_types(
        inventory.top_inventory_lines(load(spark, data_dir, INVENTORY))
    )


def largest_inventory_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten monthly inventory positions by value across all months."""
    return to_output_types(
        inventory.largest_positions(load(spark, data_dir, INVENTORY))
    )


def warehouse_inventory_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly inventory value across warehouses and track its change over time."""
    return to_output_types(inventory.warehouse_trend(load(spark, data_dir, INVENTORY)))


def approx_inventory_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the high-value and low-quantity thresholds per month to monitor drift."""
    return to_output_types(
        inventory.estimated_thresholds(load(spark, data_dir, INVENTORY))
    )


def product_line_monthly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, purchases, inventory and months of cover by product line and month."""
    return to_output_types(
        supply.monthly_flow(
            *load_all(spark, data_dir, [SALES, PURCHASES, INVENTORY]).values()
        )
    )
