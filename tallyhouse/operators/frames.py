"""Helpers for combining and reshaping DataFrames with null-safe key handling."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from tallyhouse.functions.cells import quote_identifier

_OUTPUT_TYPES = {DecimalType: "double", IntegerType: "bigint"}


def to_output_types(df: DataFrame) -> DataFrame:
    """Cast columns to their output types: decimals to double and integers to bigint."""
    select_exprs = []
    for field in df.schema:
        name = quote_identifier(field.name)
        target_type = _OUTPUT_TYPES.get(type(field.dataType))
        select_exprs.append(
            f"CAST({name} AS {target_type}) AS {name}" if target_type else name
        )
    return df.selectExpr(*select_exprs)


def summarize(
    df: DataFrame, keys: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. With no keys, always return exactly one row."""
    return df.groupBy(*keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def filter_dated_rows(facts: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``month``."""
    return facts.filter("month IS NOT NULL")


def latest_month(facts: DataFrame) -> Column:
    """Return the table's latest month as a scalar subquery, which is null if no row has a month."""
    return facts.agg(F.max("month")).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def full_outer_join_all(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames in a single shuffle. Inputs must be unique on ``keys`` and share no other columns."""
    unioned = union_all(dfs)
    return summarize(
        unioned,
        keys,
        **{name: F.max(name) for name in unioned.columns if name not in keys},
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``.

    Both sides are shuffled, even if one was just grouped by the same keys. Adaptive query execution (AQE) needs
    both shuffles to split skewed join keys.
    """
    prefix = "_right_"
    while any(name.lower().startswith(prefix) for name in left.columns):
        prefix = f"_{prefix}"
    aliases = {key: f"{prefix}{key}" for key in keys}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
        for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def with_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Repartition on all columns so that branches of a query plan can reuse an expensive aggregate.

    Spark only reuses identical exchanges, and per-branch column pruning makes them differ. Partitioning on
    every column prevents that pruning.
    """
    return df.repartition(*df.columns)
