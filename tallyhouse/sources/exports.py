"""Read exports from a data directory in batch or streaming mode and conform them to their declared schemas."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.cells import quote_identifier
from tallyhouse.functions.headers import normalize_header
from tallyhouse.sources.datasets import PRODUCTS, Dataset
from tallyhouse.sources.export_files import ExportFiles, ExportSchemaError
from tallyhouse.sources.stored_tables import empty_frame


def read_export(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the untyped rows of the file or directory ``raw_<name>.<format>``.

    If the product master has no sequence column, its rows are ordered by their position in the files.
    """
    return ExportFiles(spark, data_dir, dataset.export).read(
        dataset, dataset.arrival if dataset is PRODUCTS else None
    )


def stream_export(
    spark: SparkSession, data_dir: str, dataset: Dataset, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the existing and newly arriving files in the export's directory."""
    return ExportFiles(spark, data_dir, dataset.export).stream(dataset, files_per_batch)


def read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``export_files`` table of CSV exports awaiting ingestion, one whole file per row."""
    return ExportFiles(spark, data_dir, "export_files").as_delivered()


def empty_export(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return an empty export. Pass it through an operator to derive that operator's output schema."""
    return empty_frame(spark, dataset.schema)


def source_headers(raw_df: DataFrame, dataset: Dataset) -> dict[str, str]:
    """Map canonical names to source headers. Raise an error naming any duplicate or missing required columns."""
    names = [normalize_header(header) for header in raw_df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ExportSchemaError(
            f"{dataset.export} has more than one column for: {', '.join(duplicates)}"
        )
    missing = [name for name in dataset.required if name not in names]
    if missing:
        raise ExportSchemaError(
            f"{dataset.export} lacks required columns: {', '.join(missing)}"
        )
    return dict(zip(names, raw_df.columns))


def conform(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the dataset's columns as strings with canonical names, plus the arrival column if present.

    Missing optional columns are filled with nulls and unknown columns are dropped.
    """
    headers = source_headers(raw_df, dataset)
    exprs = [
        f"string({quote_identifier(headers[name]) if name in headers else 'NULL'}) AS {name}"
        for name in dataset.cells
    ]
    if dataset.arrival in headers:
        header = headers[dataset.arrival]
        is_position = isinstance(raw_df.schema[header].dataType, StructType)
        arrival = (
            quote_identifier(header)
            if is_position
            else f"CAST({quote_identifier(header)} AS {dataset.arrival_type})"
        )
        exprs.append(f"{arrival} AS {dataset.arrival}")
    return raw_df.selectExpr(*exprs)


def conform_with_arrival(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply ``conform`` and require an arrival column comparable across exports. File positions do not qualify."""
    conformed_df = conform(raw_df, dataset)
    if (dataset.arrival, dataset.arrival_type) not in conformed_df.dtypes:
        raise ExportSchemaError(
            f"{dataset.export} lacks {dataset.arrival}, which says when its rows arrived"
        )
    return conformed_df
