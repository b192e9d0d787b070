"""Streaming jobs that process all available files of their export and return their output table.

Each job resumes from the checkpoint in ``output_dir``. If ``output_dir`` is omitted, the job starts from
scratch in a new directory under the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import to_output_types
from tallyhouse.sources.datasets import INVENTORY, PURCHASES, SALES
from tallyhouse.sources.exports import stream_export
from tallyhouse.sources.storage import new_work_folder
from tallyhouse.streaming import jobs


def stream_clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the sales stream and append it to the sales fact table."""
    job = jobs.sales_facts(
        stream_export(spark, data_dir, SALES), _folder(spark, output_dir)
    )
    return to_output_types(job.catch_up())


def stream_monthly_product_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly sales per product line from the sales stream."""
    job = jobs.monthly_product_sales(
        stream_export(spark, data_dir, SALES), _folder(spark, output_dir)
    )
    return to_output_types(job.catch_up())


def stream_late_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per late delivery in the purchases stream."""
    job = jobs.late_delivery_alerts(
        stream_export(spark, data_dir, PURCHASES), _folder(spark, output_dir)
    )
    return to_output_types(job.catch_up())


def stream_latest_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest stock level per item and warehouse from an out-of-order inventory stream."""
    job = jobs.latest_stock(
        stream_export(spark, data_dir, INVENTORY), _folder(spark, output_dir)
    )
    return to_output_types(job.catch_up())


def stream_sales_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on each daily sales load as it arrives to detect bad exports early."""
    job = jobs.sales_delivery_quality(
        stream_export(spark, data_dir, SALES), _folder(spark, output_dir)
    )
    return to_output_types(job.catch_up())


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_work_folder(spark, "stream")
