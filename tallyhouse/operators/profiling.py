"""Profile the effect of cleaning on raw exports. All raw rows are counted, including duplicates."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import cells
from tallyhouse.functions.hierarchy import hierarchy_columns, product_line_source
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.cleaning import parse_rows
from tallyhouse.operators.frames import summarize, union_all
from tallyhouse.sources.datasets import Dataset, ColumnKind
from tallyhouse.sources.exports import source_headers

_COLUMN_KEY = ("table_name", "column_name")


def profile_text_columns(exports: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count trimmed and nulled cells per text column, and distinct values before and after cleaning."""
    value_counts = summarize(
        _unpivot_exports(exports, ColumnKind.TEXT),
        [*_COLUMN_KEY, "raw_value"],
        cells=F.sum("cells"),
    )
    raw = F.col("raw_value")
    cleaned = F.col("cleaned")
    count = F.col("cells")
    return summarize(
        value_counts.withColumn("cleaned", cells.text("raw_value")),
        _COLUMN_KEY,
        cell_count=sum_or_zero(count),
        null_cells=sum_or_zero(F.when(raw.isNull(), count)),
        blanked_cells=sum_or_zero(F.when(raw.isNotNull() & cleaned.isNull(), count)),
        trimmed_cells=sum_or_zero(F.when(raw != cleaned, count)),
        distinct_before=F.count(raw),
        distinct_after=F.count_distinct(cleaned),
    )


def profile_number_columns(exports: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count blank, parsed and invalid cells per numeric column, and compute the min, max and sum."""
    parsed_df = _unpivot_exports(
        exports, ColumnKind.NUMBER, ColumnKind.WHOLE_NUMBER
    ).withColumns(
        {
            "is_blank": F.isnull(cells.text("raw_value")),
            "value": cells.number("raw_value"),
        }
    )
    is_valid_for_kind = (F.col("kind") == ColumnKind.NUMBER.value) | (
        F.col("value") % 1 == 0
    )
    is_blank = F.col("is_blank")
    value = F.col("value")
    count = F.col("cells")
    return summarize(
        parsed_df.withColumn("value", F.when(is_valid_for_kind, value)),
        _COLUMN_KEY,
        blank_cells=sum_or_zero(F.when(is_blank, count)),
        parsed_cells=F.count(value),
        junk_cells=F.count_if(~is_blank & value.isNull()),
        min_value=F.min(value),
        max_value=F.max(value),
        total_value=sum_or_zero(value),
    )


def profile_date_columns(exports: Mapping[Dataset, DataFrame]) -> DataFrame:
    """List each distinct raw date value with its format, parsed date and serial date for round-tripping."""
    non_null_df = _unpivot_exports(exports, ColumnKind.DATE).filter(
        "raw_value IS NOT NULL"
    )
    value_counts = summarize(non_null_df, ["raw_value"], cell_count=F.count("*"))
    kind = (
        F.when(F.isnull("parsed_date"), "invalid")
        .when(cells.is_serial_date("raw_value"), "serial")
        .otherwise("text")
    )
    return value_counts.withColumn("parsed_date", cells.date("raw_value")).select(
        "raw_value",
        kind.alias("kind"),
        "parsed_date",
        cells.to_serial_date("parsed_date").alias("day_serial"),
        "cell_count",
    )


def profile_product_hierarchy(exports: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count rows and items per export, product family, product line and the line's source field."""
    keys = ["table_name", "product_family", "product_line", "line_source"]

    def classify_items(dataset: Dataset, raw_df: DataFrame) -> DataFrame:
        lineage_columns = {
            "table_name": F.lit(dataset.export),
            "line_source": product_line_source(dataset.item_group),
        }
        classified_df = parse_rows(raw_df, dataset).withColumns(
            lineage_columns | hierarchy_columns(dataset.item_group)
        )
        return classified_df.select(*keys, "item_code")

    items = union_all(
        classify_items(dataset, raw_df) for dataset, raw_df in exports.items()
    )
    return summarize(
        items, keys, row_count=F.count("*"), item_count=F.count_distinct("item_code")
    )


def _unpivot_exports(
    exports: Mapping[Dataset, DataFrame], *kinds: ColumnKind
) -> DataFrame:
    """Unpivot columns of the given kinds to one row per cell, labeled by source header, with ``cells`` = 1.

    Each column also gets a placeholder row with ``cells`` = 0, so that it is reported even if its table is empty.
    """
    unpivoted_dfs, placeholder_entries = [], []
    for dataset, raw_df in exports.items():
        headers = source_headers(raw_df, dataset)
        entries = []
        for name in dataset.columns_of(*kinds):
            if name in headers:
                labels = [
                    F.lit(dataset.export),
                    F.lit(headers[name]),
                    F.lit(dataset.cells[name].value),
                ]
                entries.append(
                    [
                        *labels,
                        F.col(cells.quote_identifier(headers[name])).cast("string"),
                    ]
                )
                placeholder_entries.append([*labels, F.lit(None)])
        if entries:
            unpivoted_dfs.append(_stack_columns(raw_df, entries, weight=1))
    single_row_df = next(iter(exports.values())).sparkSession.range(1, numPartitions=1)
    return union_all(
        [*unpivoted_dfs, _stack_columns(single_row_df, placeholder_entries, weight=0)]
    )


def _stack_columns(
    df: DataFrame, entries: list[list[Column]], weight: int
) -> DataFrame:
    stack = F.stack(F.lit(len(entries)), *chain.from_iterable(entries))
    return df.select(
        stack.alias(*_COLUMN_KEY, "kind", "raw_value"), F.lit(weight).alias("cells")
    )
