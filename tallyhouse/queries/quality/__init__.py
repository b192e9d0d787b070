"""Data quality checks and reconciliation reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import consistency, quality
from tallyhouse.operators.frames import to_output_types
from tallyhouse.operators.reports import build_reports
from tallyhouse.plans.loading import load, load_all, load_and_materialize
from tallyhouse.plans.publishing import Publisher
from tallyhouse.sources import storage
from tallyhouse.sources.datasets import (
    AP,
    AR,
    FACT_DATASETS,
    INVENTORY,
    PRODUCTS,
    PURCHASES,
    SALES,
)
from tallyhouse.sources.outputs import write_dataset


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all checks on the six cleaned tables, write the report as CSV and return it."""
    output_dir = output_dir or storage.new_work_folder(spark, "quality")
    (report,) = Publisher(spark, load_all(spark, data_dir), output_dir).reports(
        ["data_quality_report"]
    )
    return to_output_types(report.rows)


def data_quality_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 checks from the data quality report, prioritized by status and issue count."""
    return to_output_types(
        quality.prioritize_findings(quality.quality_report(load_all(spark, data_dir)))
    )


def dq_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the cleaned tables that has missing values."""
    return to_output_types(
        quality.run_row_checks(load_all(spark, data_dir), [quality.missing_values])
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows with duplicate business keys."""
    return to_output_types(quality.run_duplicate_key_checks(load_all(spark, data_dir)))


def dq_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or unparseable values in the date columns that reports depend on."""
    return to_output_types(
        quality.run_row_checks(
            load_all(spark, data_dir, FACT_DATASETS), [quality.invalid_dates]
        )
    )


def dq_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative quantities, prices and balances."""
    return to_output_types(
        quality.run_row_checks(
            load_all(spark, data_dir, FACT_DATASETS), [quality.negative_values]
        )
    )


def dq_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales totals that do not match quantity times price, in each currency."""
    return to_output_types(
        quality.run_row_checks(
            load_all(spark, data_dir, [SALES]), [quality.reconciliations]
        )
    )


def dq_outstanding_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outstanding balances that do not match the document total minus payments, in each ledger."""
    return to_output_types(
        quality.run_row_checks(
            load_all(spark, data_dir, [AR, AP]), [quality.reconciliations]
        )
    )


def sales_exception_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales rows that trigger data quality warnings to a review table and return their keys and reasons."""
    review_dir = f"{output_dir or storage.new_work_folder(spark, 'exceptions')}/review/sales_exceptions"
    exceptions_df = write_dataset(
        quality.sales_exceptions(load(spark, data_dir, SALES)), review_dir, replace=True
    )
    return to_output_types(
        exceptions_df.select(*quality.BUSINESS_KEYS[SALES], "reasons")
    )


def product_master_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales, purchase and inventory rows whose item is missing from or inconsistent with the product master."""
    tables = load_all(spark, data_dir, [SALES, PURCHASES, INVENTORY, PRODUCTS])
    products_df = tables.pop(PRODUCTS)
    return to_output_types(consistency.master_coverage(tables, products_df))


def report_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile report totals with the cleaned fact tables and show amounts excluded due to missing dates."""
    with storage.scratch_folder(spark, "reconciliation") as scratch_dir:
        fact_tables = load_and_materialize(spark, data_dir, scratch_dir, FACT_DATASETS)
        reports = build_reports(
            fact_tables, consistency.COMPLETE_REPORTS + consistency.MONTHLY_REPORTS
        )
        return storage.checkpoint(
            to_output_types(consistency.reconcile_totals(fact_tables, reports))
        )
