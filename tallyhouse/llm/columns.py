"""Helpers for adding result columns to a documents DataFrame with arbitrary existing column names."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import null_safe_join


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def unique_column_name(docs: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``, ignoring case."""
    name, existing_names = f"_{base_name}", {name.lower() for name in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields to ``docs`` as top-level columns, overwriting any with the same name."""
    temp_col = unique_column_name(docs, "result")
    df = docs.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame,
    join_keys: Mapping[str, Column],
    results_df: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``results_df`` to ``docs`` and add the fields of the struct returned by ``build_result``.

    ``build_result`` receives the matched row's non-key columns as a struct, or null if there is no match.
    ``join_keys`` maps each key column of ``results_df`` to an expression over ``docs``. The join is null-safe.
    """
    key_aliases = {key: unique_column_name(docs, key) for key in join_keys}
    match_col = unique_column_name(docs, "found")
    keyed_df = docs.withColumns(
        {key_aliases[key]: expr for key, expr in join_keys.items()}
    )
    payload = F.struct(*[name for name in results_df.columns if name not in join_keys])
    lookup_df = results_df.select(
        *join_keys, payload.alias(match_col)
    ).withColumnsRenamed(key_aliases)
    joined_df = null_safe_join(keyed_df, lookup_df, list(key_aliases.values()), "left")
    return with_struct_fields(joined_df, build_result(F.col(match_col))).drop(
        match_col, *key_aliases.values()
    )
