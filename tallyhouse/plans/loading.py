"""Load and clean the exports in a data directory."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import (
    clean,
    normalize_rows,
    with_derived_columns,
    with_parsed_numbers,
)
from tallyhouse.operators.repeats import MAY_REPEAT, with_repeats_marked
from tallyhouse.sources import storage
from tallyhouse.sources.datasets import DATASETS, PRODUCTS, Dataset, ColumnKind
from tallyhouse.sources.exports import conform, read_export

MAX_CONCURRENT_JOBS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run independent Spark jobs concurrently, so that straggler tasks do not leave the cluster idle."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def read_exports(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = DATASETS
) -> dict[Dataset, DataFrame]:
    """Read the raw exports. A missing export raises an error that names it."""
    return run_concurrently(
        spark, datasets, lambda dataset: read_export(spark, data_dir, dataset)
    )


def load(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Return one cleaned table as a lazily evaluated DataFrame."""
    return clean(read_export(spark, data_dir, dataset), dataset)


def load_all(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = DATASETS
) -> dict[Dataset, DataFrame]:
    """Return the cleaned tables as lazily evaluated DataFrames, in the order of ``datasets``."""
    return run_concurrently(
        spark, datasets, lambda dataset: load(spark, data_dir, dataset)
    )


def load_and_materialize(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> dict[Dataset, DataFrame]:
    """Materialize the cleaned tables as Parquet in a new ``work_dir``, for jobs that read them repeatedly.

    The expensive cleaning step then runs only once, and each report scans only the columns it needs. All
    exports are validated before any is cleaned.
    """
    exports = run_concurrently(
        spark,
        datasets,
        lambda dataset: conform(read_export(spark, data_dir, dataset), dataset),
    )
    return run_concurrently(
        spark,
        exports,
        lambda dataset: _materialize_cleaned(exports[dataset], dataset, work_dir),
    )


def _materialize_cleaned(raw: DataFrame, dataset: Dataset, work_dir: str) -> DataFrame:
    """Materialize the same rows as ``clean``, writing rows known to be unique without a shuffle.

    Their derived columns are computed on read to save storage. Duplicate candidates also retain their unparsed
    numeric values, which are used for deduplication.
    """
    table_dir = f"{work_dir}/{dataset.table}"
    if dataset is PRODUCTS:
        return storage.store(clean(raw, dataset), table_dir, storage.COMPRESSION_CODEC)
    numeric_columns = dataset.columns_of(ColumnKind.NUMBER, ColumnKind.WHOLE_NUMBER)
    flagged = with_repeats_marked(
        normalize_rows(raw, dataset),
        list(dataset.cells),
        f"{table_dir}/repeated_hashes",
    )
    typed = with_parsed_numbers(
        flagged.withColumn(
            "as_written", F.when(F.col(MAY_REPEAT), F.struct(*numeric_columns))
        ),
        dataset,
    )
    rows = storage.store(
        typed.select(*dataset.cells, MAY_REPEAT, "as_written"),
        f"{table_dir}/rows",
        storage.COMPRESSION_CODEC,
    )
    duplicate_candidates = rows.filter(MAY_REPEAT).select(
        *dataset.columns_of(ColumnKind.TEXT, ColumnKind.DATE), "as_written.*"
    )
    deduplicated = storage.store(
        clean(duplicate_candidates, dataset),
        f"{table_dir}/merged",
        storage.COMPRESSION_CODEC,
    )
    return with_derived_columns(
        rows.filter(~F.col(MAY_REPEAT)).select(*dataset.cells), dataset
    ).unionByName(deduplicated)
