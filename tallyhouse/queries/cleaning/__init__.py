"""Queries for the cleaned tables and for profiling how cleaning changes raw values."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import deliveries, ledgers, profiling
from tallyhouse.operators.cleaning import parse_rows
from tallyhouse.operators.frames import to_output_types
from tallyhouse.plans.loading import load, read_exports
from tallyhouse.sources.datasets import (
    AP,
    AR,
    FACT_DATASETS,
    INVENTORY,
    PAYMENTS,
    PRODUCTS,
    PURCHASES,
    SALES,
)
from tallyhouse.sources.exports import read_delivered_files


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated invoice lines with product hierarchy, estimated cost and margin."""
    return to_output_types(load(spark, data_dir, SALES))


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated purchase order rows with lead time, delay and a late delivery flag."""
    return to_output_types(load(spark, data_dir, PURCHASES))


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated inventory rows with their value and flags for negative or zero stock."""
    return to_output_types(load(spark, data_dir, INVENTORY))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with the latest record for each company and item."""
    return to_output_types(load(spark, data_dir, PRODUCTS))


def clean_ar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated receivables with their aging bucket and overdue or current amount."""
    return to_output_types(load(spark, data_dir, AR))


def clean_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated payables with their aging bucket and overdue or current amount."""
    return to_output_types(load(spark, data_dir, AP))


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated bank transfers for receivables and payables."""
    return to_output_types(load(spark, data_dir, PAYMENTS))


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the header variants in the delivered files to their standard column names."""
    return to_output_types(
        deliveries.count_header_variants(read_delivered_files(spark, data_dir))
    )


def clean_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning trims or sets to null, per export and text column."""
    return to_output_types(
        profiling.profile_text_columns(read_exports(spark, data_dir))
    )


def parse_number_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed and unparseable values per export and numeric column."""
    return to_output_types(
        profiling.profile_number_columns(read_exports(spark, data_dir))
    )


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date representation in the exports with its parsed date and date serial number."""
    return to_output_types(
        profiling.profile_date_columns(read_exports(spark, data_dir, FACT_DATASETS))
    )


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product families and lines in each export, with counts of product line fallbacks."""
    exports = read_exports(spark, data_dir, [SALES, PURCHASES, INVENTORY, PRODUCTS])
    return to_output_types(profiling.profile_product_hierarchy(exports))


def normalize_aging_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the free-text aging labels in the AR and AP ledgers to standard aging buckets."""
    ledger_dfs = [
        parse_rows(raw_df, dataset)
        for dataset, raw_df in read_exports(spark, data_dir, [AR, AP]).items()
    ]
    return to_output_types(ledgers.label_mapping(ledgers.union_ledgers(*ledger_dfs)))
