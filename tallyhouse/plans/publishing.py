"""Publish cleaned tables, reports, dashboard sheets and chart data as datasets under one output root.

Each dataset has its own folder and overwrites its previous version, so a run can be safely repeated or restarted.
Amounts are written as exact decimals.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.cells import quote_identifier
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.forecast import forecast_monthly_table
from tallyhouse.operators.frames import full_outer_join_all, summarize, union_all
from tallyhouse.operators.reports import REPORTS
from tallyhouse.operators.working_capital import executive_summary
from tallyhouse.plans.loading import run_concurrently
from tallyhouse.sources.datasets import AP, AR, INVENTORY, SALES, Dataset
from tallyhouse.sources.outputs import write_dataset

SUMMARY_SHEET = "Executive_Summary"

# Maps each sheet after the summary to its source report, in dashboard order.
REPORT_SHEETS = {
    "Sales_Monthly": "monthly_sales_summary",
    "Product_Line_Performance": "product_line_performance",
    "Forecast_Results": "forecast_results",
    "Inventory_Summary": "monthly_inventory_summary",
    "AR_Aging": "ar_aging_summary",
    "AP_Aging": "ap_aging_summary",
    "Working_Capital_KPIs": "working_capital_kpis",
    "Data_Quality_Checks": "data_quality_report",
}

FORECAST_CHART = "forecast_product_lines"
_MONTHLY = "monthly_product_sales"
_FORECAST = "forecast_results"

# The summary mixes amounts and days in one column. CSV uses strings so that values keep the KPI sheet's formatting.
_SUMMARY_TYPES = {"csv": "string", "parquet": "decimal(38,8)"}


@dataclass(frozen=True)
class PublishedDataset:
    """A written dataset. ``rows`` is a DataFrame backed by its output files."""

    folder: str
    name: str
    path: str
    rows: DataFrame


class Publisher:
    """Writes the outputs derived from one set of cleaned tables, reusing reports that it has already written."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[Dataset, DataFrame],
        output_root: str,
        file_format: str = "csv",
    ):
        self._spark = spark
        self._tables = tables
        self._output_root = output_root
        self._file_format = file_format
        self._written_reports: dict[str, DataFrame] = {}

    def clean_tables(self) -> list[PublishedDataset]:
        """Write the cleaned tables to ``processed/``."""
        tables_by_name = {
            dataset.table: table for dataset, table in self._tables.items()
        }
        return self._write_all("processed", list(tables_by_name), tables_by_name.get)

    def reports(self, names: Sequence[str] = tuple(REPORTS)) -> list[PublishedDataset]:
        """Write the named reports to ``tables/``. Defaults to all, including KPIs, forecast and data quality."""
        self._written_reports = {}
        published: dict[str, PublishedDataset] = {}

        def write_report(name: str) -> None:
            published[name] = self._write("tables", name, self._sorted_report(name))
            self._written_reports[name] = published[name].rows
            if name == _MONTHLY and _FORECAST in names:
                write_report(_FORECAST)

        # Write the forecast after the monthly table to avoid re-aggregating the facts.
        run_concurrently(
            self._spark,
            [name for name in names if name != _FORECAST or _MONTHLY not in names],
            write_report,
        )
        return [published[name] for name in names]

    def dashboard(self) -> list[PublishedDataset]:
        """Write the sheets to ``dashboard/``. The summary is derived from the written KPI sheet."""
        sheets = self._write_all(
            "dashboard",
            list(REPORT_SHEETS),
            lambda sheet: self._sorted_report(REPORT_SHEETS[sheet]),
        )
        indicators = next(
            sheet.rows
            for sheet in sheets
            if REPORT_SHEETS[sheet.name] == "working_capital_kpis"
        )
        summary = executive_summary(indicators, _SUMMARY_TYPES[self._file_format])
        return [self._write("dashboard", SUMMARY_SHEET, summary), *sheets]

    def charts(self) -> list[PublishedDataset]:
        """Write each chart's data points to ``charts/``, in plotting order."""
        tables = self._tables
        chart_builders = {
            "monthly_sales_trend": lambda: charts.revenue_trend(tables[SALES]),
            "top_product_lines_revenue": lambda: charts.top_lines_by_revenue(
                tables[SALES]
            ),
            "inventory_value_by_product_line": lambda: charts.top_lines_by_stock_value(
                tables[INVENTORY]
            ),
            "ar_aging_buckets": lambda: charts.aging_buckets(tables[AR], "AR"),
            "ap_aging_buckets": lambda: charts.aging_buckets(tables[AP], "AP"),
            "working_capital_kpis": lambda: charts.working_capital_days(
                self._report("working_capital_kpis")
            ),
        }

        def build_chart_data(chart: str) -> DataFrame:
            if chart == FORECAST_CHART:
                return charts.forecast_lines(self._sorted_report(_FORECAST))
            return chart_builders[chart]().orderBy("point_order")

        return self._write_all(
            "charts", [FORECAST_CHART, *chart_builders], build_chart_data
        )

    def _report(self, name: str) -> DataFrame:
        if name in self._written_reports:
            return self._written_reports[name]
        if name == _FORECAST and _MONTHLY in self._written_reports:
            return forecast_monthly_table(self._written_reports[_MONTHLY])
        return REPORTS[name].build(self._tables)

    def _sorted_report(self, name: str) -> DataFrame:
        is_presorted = name == _FORECAST and name not in self._written_reports
        return (
            self._report(name)
            if is_presorted
            else REPORTS[name].in_export_order(self._report(name))
        )

    def _write_all(
        self, folder: str, names: Sequence[str], build: Callable[[str], DataFrame]
    ) -> list[PublishedDataset]:
        return list(
            run_concurrently(
                self._spark, names, lambda name: self._write(folder, name, build(name))
            ).values()
        )

    def _write(self, folder: str, name: str, df: DataFrame) -> PublishedDataset:
        path = f"{self._output_root}/{folder}/{name}"
        return PublishedDataset(
            folder, name, path, write_dataset(df, path, self._file_format, replace=True)
        )


def build_manifest(datasets: Sequence[PublishedDataset]) -> DataFrame:
    """List each dataset's ``position``, ``folder``, ``name``, ``column_count`` and ``row_count``, as read back."""
    spark = datasets[0].rows.sparkSession
    numbered = list(enumerate(datasets, start=1))
    metadata = pa.table(
        {
            "position": [position for position, _ in numbered],
            "folder": [dataset.folder for dataset in datasets],
            "name": [dataset.name for dataset in datasets],
            "column_count": [len(dataset.rows.columns) for dataset in datasets],
        }
    )
    rows = union_all(
        dataset.rows.select(F.lit(position).alias("position"))
        for position, dataset in numbered
    )
    row_counts = summarize(rows, ["position"], row_count=F.count("*"))
    return full_outer_join_all(
        [spark.createDataFrame(metadata), row_counts], ["position"]
    ).fillna({"row_count": 0})


def reconcile_row_counts(
    exports: Mapping[Dataset, DataFrame], published: Sequence[PublishedDataset]
) -> DataFrame:
    """Count raw, cleaned and removed rows per table, plus the nulls and text characters in its output files."""

    def build_metric_exprs(df: DataFrame) -> list[str]:
        null_flags = [f"int({quote_identifier(name)} IS NULL)" for name in df.columns]
        lengths = [
            f"coalesce(length({quote_identifier(name)}), 0L)"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        return [
            "1 AS clean_rows",
            f"{' + '.join(null_flags)} AS null_cells",
            f"{' + '.join(lengths)} AS text_chars",
        ]

    raw_counts = [
        summarize(raw, [], table_name=F.lit(dataset.table), raw_rows=F.count("*"))
        for dataset, raw in exports.items()
    ]
    clean_metrics = [
        table.rows.selectExpr(*build_metric_exprs(table.rows)).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in published
    ]
    return summarize(
        union_all(raw_counts + clean_metrics),
        ["table_name"],
        raw_rows=sum_or_zero("raw_rows"),
        clean_rows=sum_or_zero("clean_rows"),
        removed_rows=sum_or_zero("raw_rows") - sum_or_zero("clean_rows"),
        null_cells=sum_or_zero("null_cells"),
        text_chars=sum_or_zero("text_chars"),
    )
