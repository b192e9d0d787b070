"""Streaming job definitions. Each job takes a raw export stream and the directory for its output table.

The final tables do not depend on arrival order or on how rows are split across files and micro-batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import parse_rows
from tallyhouse.operators.frames import summarize
from tallyhouse.operators.quality import is_total_mismatch
from tallyhouse.plans.incremental import (
    LateDeliveries,
    MonthlyProductStore,
    SalesFacts,
    StockStore,
)
from tallyhouse.sources.datasets import INVENTORY, PURCHASES, SALES
from tallyhouse.sources.exports import conform_with_arrival
from tallyhouse.streaming.sinks import StoreSinkJob, StreamJob, UpsertSinkJob


def sales_facts(raw_sales: DataFrame, path: str) -> StreamJob:
    """Append deduplicated sales lines to the sales fact table."""
    return StoreSinkJob(raw_sales, path, SalesFacts)


def monthly_product_sales(raw_sales: DataFrame, path: str) -> StreamJob:
    """Maintain sales aggregates per company, month and product line. A late-arriving line restates its month."""
    return StoreSinkJob(raw_sales, path, MonthlyProductStore)


def late_delivery_alerts(raw_purchases: DataFrame, path: str) -> StreamJob:
    """Append one alert for each distinct purchase row delivered after its expected date."""
    return StoreSinkJob(raw_purchases, path, LateDeliveries)


def latest_stock(raw_inventory: DataFrame, path: str) -> StreamJob:
    """Maintain stock per item and warehouse as of its latest date. Rows for earlier dates never overwrite it."""
    return StoreSinkJob(raw_inventory, path, StockStore)


def sales_delivery_quality(raw_sales: DataFrame, path: str) -> StreamJob:
    """Maintain data quality metrics for sales lines per load date. Duplicates are included in the counts."""
    checks = {
        "invalid_dates": F.isnull("inv_date"),
        "negative_quantities": F.col("quantity") < 0,
        "usd_mismatches": is_total_mismatch("usd"),
        "idr_mismatches": is_total_mismatch("idr"),
    }
    metrics_df = summarize(
        parse_rows(conform_with_arrival(raw_sales, SALES), SALES),
        ["load_date"],
        records_checked=F.count("*"),
        **{name: F.count_if(is_violation) for name, is_violation in checks.items()},
        oldest_inv_date=F.min("inv_date"),
    )
    status = F.when(F.greatest(*checks) > 0, "WARN").otherwise("PASS")
    return UpsertSinkJob(metrics_df.withColumn("status", status), path, ["load_date"])


# Maps each job name to its source dataset and factory function.
JOBS = {
    "sales_facts": (SALES, sales_facts),
    "monthly_product_sales": (SALES, monthly_product_sales),
    "late_delivery_alerts": (PURCHASES, late_delivery_alerts),
    "latest_stock": (INVENTORY, latest_stock),
    "sales_delivery_quality": (SALES, sales_delivery_quality),
}
