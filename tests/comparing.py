"""Compare Spark results with DuckDB's."""

import math
import os

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.datasets import DATASETS, PAYMENTS

TABLES = (*[dataset.export for dataset in (*DATASETS, PAYMENTS)], "export_files")

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = f"{data_dir}/{table}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(table)
    return connection


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles with a small tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_is_equal, left, right)
        ), f"{left} != {right}"


def _sort_key(row) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    null_flags = [value is None for value in row]
    return (
        non_floats,
        null_flags,
        [float(f"{value:.13g}") for value in row if isinstance(value, float)],
    )


def _is_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted
