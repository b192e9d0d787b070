"""Jobs that publish results to downstream tools as files or SQL views.

Jobs that write files read them back and return a summary. If ``output_dir`` is omitted, they write to a new
directory under the session's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import clean_all
from tallyhouse.operators.frames import union_all
from tallyhouse.plans import sql_views
from tallyhouse.plans.incremental import BATCH_STARTS, split_into_load_batches
from tallyhouse.plans.loading import load_and_materialize, read_exports
from tallyhouse.plans.publishing import (
    FORECAST_CHART,
    Publisher,
    reconcile_row_counts,
    build_manifest,
)
from tallyhouse.sources.datasets import AP, AR, FACT_DATASETS, INVENTORY, SALES
from tallyhouse.sources.storage import checkpoint, new_work_folder, scratch_folder


def export_clean_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned tables as CSV and report whether rows, nulls and characters survive the round trip."""
    exports = read_exports(spark, data_dir)
    publisher = Publisher(
        spark, clean_all(exports), output_dir or new_work_folder(spark, "output")
    )
    return reconcile_row_counts(exports, publisher.clean_tables())


def dashboard_tables_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nine management dashboard sheets as separate datasets and return their manifest."""
    with scratch_folder(spark, "dashboard") as scratch_dir:
        tables = load_and_materialize(spark, data_dir, scratch_dir)
        sheets = Publisher(
            spark, tables, output_dir or new_work_folder(spark, "output")
        ).dashboard()
    return build_manifest(sheets).selectExpr(
        "position AS sheet_order", "name AS sheet_name", "row_count", "column_count"
    )


def chart_data_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all chart datasets and return the data points of the single-series charts."""
    with scratch_folder(spark, "charts") as scratch_dir:
        tables = load_and_materialize(
            spark, data_dir, scratch_dir, [SALES, INVENTORY, AR, AP]
        )
        charts = Publisher(
            spark, tables, output_dir or new_work_folder(spark, "output")
        ).charts()
    return union_all(
        chart.rows.select(F.lit(chart.name).alias("chart"), "*")
        for chart in charts
        if chart.name != FORECAST_CHART
    )


def sql_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging tables and the fifteen views, and return each view's row count and control total."""
    sql_views.define_staging(spark, read_exports(spark, data_dir, FACT_DATASETS))
    sql_views.define_views(spark)
    return checkpoint(sql_views.control_totals(spark))


def sql_views_follow_staging(
    spark: SparkSession, data_dir: str, reloaded_on: date = BATCH_STARTS[0]
) -> DataFrame:
    """Register the views once, load the staging tables twice, and return the control totals after each load.

    The first load contains rows that arrived before ``reloaded_on``, so no ledger rows. The second is a full load.
    """
    exports = read_exports(spark, data_dir, FACT_DATASETS)
    initial_exports = {
        dataset: (
            split_into_load_batches(raw_df, dataset, [reloaded_on])[0]
            if dataset.arrival
            else raw_df.limit(0)
        )
        for dataset, raw_df in exports.items()
    }
    sql_views.define_views(spark)
    totals_dfs = []
    for load_number, tables in enumerate([initial_exports, exports], start=1):
        sql_views.define_staging(spark, tables)
        totals_dfs.append(
            checkpoint(
                sql_views.control_totals(spark).selectExpr(
                    f"{load_number}L AS load_number", "*"
                )
            )
        )
    return union_all(totals_dfs)


def fact_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``fact_sales_sql`` view, which compares numbers by value when deduplicating sales."""
    sql_views.define_staging(spark, read_exports(spark, data_dir, [SALES]))
    sql_views.define_views(spark, ["fact_sales_sql"])
    return spark.table("fact_sales_sql")
