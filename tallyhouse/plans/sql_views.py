"""SQL entry point: typed staging tables and reporting views that analysts query by name.

The views use the same operators as the exported reports. However, they read from typed staging tables, where
``1,000`` and ``1000`` are the same value, so they also deduplicate rows that differ only in number formatting.
"""

from collections.abc import Mapping, Sequence
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import parse_rows, with_derived_columns
from tallyhouse.operators.frames import to_output_types
from tallyhouse.operators.repeats import MAY_REPEAT, with_repeats_marked
from tallyhouse.operators.reports import NAMED_REPORTS
from tallyhouse.plans.loading import run_concurrently
from tallyhouse.sources import storage
from tallyhouse.sources.datasets import (
    AP,
    AR,
    INVENTORY,
    PRODUCTS,
    PURCHASES,
    SALES,
    Dataset,
)
from tallyhouse.sources.exports import empty_export

STAGING_TABLES = {
    SALES: "staging_sales",
    PURCHASES: "staging_purchases",
    INVENTORY: "staging_inventory",
    PRODUCTS: "staging_master_product",
    AR: "staging_ar_aging",
    AP: "staging_ap_aging",
}

# Maps each view to the column that is summed for its control total.
CONTROL_COLUMNS = {
    "fact_sales_sql": "total_idr",
    "monthly_sales_summary_sql": "revenue_idr",
    "monthly_product_sales_sql": "revenue_idr",
    "product_line_performance_sql": "revenue_idr",
    "customer_performance_sql": "revenue_idr",
    "purchase_supplier_product_sql": "purchase_quantity",
    "purchase_price_trend_sql": "purchase_quantity",
    "late_delivery_categories_sql": "late_delivery_count",
    "monthly_inventory_summary_sql": "inventory_value_idr",
    "inventory_value_by_product_line_sql": "inventory_value_idr",
    "ar_aging_summary_sql": "outstanding",
    "ap_aging_summary_sql": "outstanding",
    "top_customers_overdue_ar_sql": "outstanding",
    "top_suppliers_overdue_ap_sql": "outstanding",
    "working_capital_kpis_sql": "cash_conversion_cycle_days",
}


def define_staging(spark: SparkSession, exports: Mapping[Dataset, DataFrame]) -> None:
    """Parse each export and overwrite its staging table with all of its rows.

    Existing views pick up the new data. Duplicate candidates are deduplicated once and stored alongside the table,
    so views do not need to deduplicate. Each export is read twice and must not change between reads. A load
    replaces the previous one only after it completes.
    """
    staging = _get_or_create_staging(spark)
    run_concurrently(
        spark, exports, lambda dataset: staging.load(spark, dataset, exports[dataset])
    )


def define_views(
    spark: SparkSession, names: Sequence[str] = tuple(CONTROL_COLUMNS)
) -> None:
    """Create or replace the named views (all by default) over the staging tables, without triggering a Spark job."""
    staging = _get_or_create_staging(spark)

    def create_view(name: str) -> None:
        report = NAMED_REPORTS[name.removesuffix("_sql")]
        facts = {dataset: staging.facts(spark, dataset) for dataset in report.sources}
        to_output_types(report.build(facts)).createOrReplaceTempView(name)

    run_concurrently(spark, names, create_view)


def control_totals(spark: SparkSession) -> DataFrame:
    """Query every view by name for its row count and control total."""
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{view}' AS view_name, count(*) AS row_count,"
            f" double(coalesce(sum({column}), 0)) AS control_total FROM {view}"
            for view, column in CONTROL_COLUMNS.items()
        )
    )


class _SessionStaging:
    """One session's staged rows and facts, stored in the shared folder under paths that are stable across loads."""

    def __init__(self, spark: SparkSession):
        self._shelf = storage.WorkFolder(spark, "staging")
        self._defined: set[Dataset] = set()

    def facts(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        """Return the deduplicated facts of the load that is current at query time. Empty before the first load."""
        return spark.table(self._tables(spark, dataset)["facts"])

    def load(self, spark: SparkSession, dataset: Dataset, raw: DataFrame) -> None:
        tables = self._tables(spark, dataset)
        rows = parse_rows(raw, dataset)
        if (dataset.arrival, dataset.arrival_type) not in rows.dtypes:
            rows = rows.select(*dataset.cells)
        with self._shelf.replacing(dataset.name) as folder:
            flagged = with_repeats_marked(
                rows, list(dataset.cells), f"{folder}/repeated_hashes"
            )
            duplicate_candidates = storage.store(
                flagged, f"{folder}/rows", storage.COMPRESSION_CODEC
            ).filter(MAY_REPEAT)
            duplicate_candidates.select(*dataset.cells).distinct().write.parquet(
                f"{folder}/merged", compression=storage.COMPRESSION_CODEC
            )
        for name in tables.values():
            spark.catalog.refreshTable(name)

    def _tables(self, spark: SparkSession, dataset: Dataset) -> dict[str, str]:
        """Return the dataset's two table names by role, registering them once so all views share their file indexes."""
        tables = {
            "rows": STAGING_TABLES[dataset],
            "facts": f"{STAGING_TABLES[dataset]}_distinct",
        }
        with _STAGING_LOCK:
            if dataset not in self._defined or not all(
                map(spark.catalog.tableExists, tables.values())
            ):
                empty_df = parse_rows(empty_export(spark, dataset), dataset)
                rows = self._stored(
                    f"{dataset.name}/rows",
                    empty_df.withColumn(MAY_REPEAT, F.lit(False)),
                )
                deduplicated = self._stored(
                    f"{dataset.name}/merged", empty_df.select(*dataset.cells)
                )
                distinct_rows = (
                    rows.filter(~F.col(MAY_REPEAT))
                    .select(*dataset.cells)
                    .union(deduplicated)
                )
                rows.drop(MAY_REPEAT).createOrReplaceTempView(tables["rows"])
                with_derived_columns(distinct_rows, dataset).createOrReplaceTempView(
                    tables["facts"]
                )
                self._defined.add(dataset)
        return tables

    def _stored(self, name: str, template_df: DataFrame) -> DataFrame:
        return template_df.sparkSession.read.schema(template_df.schema).parquet(
            self._shelf.folder(name)
        )


_STAGING_BY_SESSION: WeakKeyDictionary[SparkSession, _SessionStaging] = (
    WeakKeyDictionary()
)
_STAGING_LOCK = Lock()


def _get_or_create_staging(spark: SparkSession) -> _SessionStaging:
    with _STAGING_LOCK:
        if spark not in _STAGING_BY_SESSION:
            _STAGING_BY_SESSION[spark] = _SessionStaging(spark)
        return _STAGING_BY_SESSION[spark]
