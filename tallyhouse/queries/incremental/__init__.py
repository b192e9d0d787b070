"""Incremental jobs that update stored tables and return the updated table or a load summary.

Each job resumes from the state in ``output_dir``. If ``output_dir`` is omitted, the job starts from scratch
in a new directory under the session's shared directory.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import to_output_types, summarize
from tallyhouse.operators.purchasing import ORDER_LINE_KEY
from tallyhouse.operators.sales import sales_totals
from tallyhouse.plans.incremental import (
    BATCH_STARTS,
    OrderLineStore,
    ProductStore,
    SalesStore,
    split_into_load_batches,
)
from tallyhouse.plans.staging import StagingArea
from tallyhouse.sources.datasets import PRODUCTS, PURCHASES, SALES
from tallyhouse.sources.exports import read_delivered_files, read_export
from tallyhouse.sources.storage import new_work_folder


def load_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV files into staging tables and return each file's status and row counts."""
    staging = StagingArea(spark, output_dir or new_work_folder(spark, "staging"))
    staging.load(read_delivered_files(spark, data_dir))
    return staging.report()


def merge_sales_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered sales files into the fact table, deduplicating against previously loaded rows."""
    store = SalesStore(spark, output_dir or new_work_folder(spark, "sales"))
    store.apply(read_export(spark, data_dir, SALES))
    store.merge_files(read_delivered_files(spark, data_dir))
    monthly_summary_df = summarize(
        store.history.read(),
        ["company", "month"],
        stored_rows=F.count_if(F.isnull("staging_load")),
        inserted_rows=F.count("staging_load"),
        **sales_totals("quantity_sold", "revenue_idr"),
    )
    return to_output_types(monthly_summary_df)


def incremental_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: Sequence[date] = BATCH_STARTS,
) -> DataFrame:
    """Update the monthly summary from the sales export in batches, recomputing months with late-arriving rows."""
    store = SalesStore(
        spark, output_dir or new_work_folder(spark, "sales"), batch_starts
    )
    for batch_df in split_into_load_batches(
        read_export(spark, data_dir, SALES), SALES, batch_starts
    ):
        store.apply(batch_df)
    return to_output_types(store.read())


def product_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = 3,
) -> DataFrame:
    """Upsert the product master into the product dimension in batches of roughly equal size."""
    store = ProductStore(spark, output_dir or new_work_folder(spark, "products"))
    store.apply_evenly(read_export(spark, data_dir, PRODUCTS), batch_count)
    return to_output_types(store.read())


def purchase_line_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: Sequence[date] = BATCH_STARTS,
) -> DataFrame:
    """Upsert the current version of each purchase order line, since open lines are resent after delivery."""
    store = OrderLineStore(spark, output_dir or new_work_folder(spark, "order-lines"))
    for batch_df in split_into_load_batches(
        read_export(spark, data_dir, PURCHASES), PURCHASES, batch_starts
    ):
        store.apply(batch_df)
    detail_columns = [
        "card_name",
        "expected_deliv_date",
        "actual_deliv_date",
        "quantity",
        "price_usd",
    ]
    return to_output_types(
        store.read().select(*ORDER_LINE_KEY, *detail_columns, "status", "version_count")
    )
