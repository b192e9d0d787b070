"""Parse and validate delivered CSV files.

The input has one row per file: ``file_id``, ``file_name``, ``dataset``, ``load_date``, ``csv_text``. Each file
has its own header, so columns are resolved by name per file. Data lines are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import csv_text
from tallyhouse.functions.headers import standard_name_of
from tallyhouse.operators.frames import summarize
from tallyhouse.sources.datasets import DATASETS

LOADED = "loaded"

# Destinations for file status records and malformed lines. Valid lines use their dataset name as the destination.
FILES = "files"
BAD_LINES = "bad_lines"

FILE_COLUMNS = ("file_id", "file_name", "dataset", "load_date")
CELL_COLUMNS = tuple(
    dict.fromkeys(name for dataset in DATASETS for name in dataset.cells)
)

RECORD_SCHEMA = ", ".join(
    [
        "file_id bigint, file_name string, dataset string, load_date date",
        "destination string, line_number int, status string, text string",
        *[f"{name} string" for name in CELL_COLUMNS],
    ]
)


def count_header_variants(files: DataFrame) -> DataFrame:
    """Return each raw header field per dataset, with its standard name and the number of files that use it."""
    headers = _with_header(files).select(
        "dataset", F.explode_outer(F.array_distinct("header")).alias("field")
    )
    variants = summarize(
        headers.filter("field IS NOT NULL"),
        ["dataset", "field"],
        file_count=F.count("*"),
    )
    return variants.select(
        "dataset",
        F.col("field").alias("source_header"),
        standard_name_of(F.col("field")).alias("column_name"),
        "file_count",
    )


def split_into_records(files: DataFrame) -> DataFrame:
    """Split files into file-level and line-level records that follow ``RECORD_SCHEMA``.

    Each file produces one ``FILES`` record with its ``status`` and, if rejected, its full ``text``. Each data
    line of a loaded file produces a record for its dataset with the raw field values or, if malformed, a
    ``BAD_LINES`` record with the error in ``status`` and the raw line in ``text``.
    """
    is_data = F.col("position") > 0
    parse_error = F.col("fault")
    is_valid = is_data & parse_error.isNull()
    records = _explode_lines(files).select(
        *FILE_COLUMNS,
        F.when(is_valid, F.col("dataset"))
        .when(is_data, BAD_LINES)
        .otherwise(FILES)
        .alias("destination"),
        "entry.line_number",
        F.when(is_data, parse_error).otherwise(F.col("status")).alias("status"),
        F.when(parse_error.isNotNull(), F.col("entry.line"))
        .otherwise(F.col("refused_text"))
        .alias("text"),
        F.when(is_valid, F.col("fields")).alias("cells"),
        "places",
    )
    cell_exprs = [
        f"get(cells, places[{index}]) AS {name}"
        for index, name in enumerate(CELL_COLUMNS)
    ]
    return records.selectExpr("* EXCEPT (cells, places)", *cell_exprs)


def _explode_lines(files: DataFrame) -> DataFrame:
    """Return one row per line of each loaded file (header at ``position`` 0) and one row per rejected file.

    ``places`` holds the index of each of ``CELL_COLUMNS`` in the file's header, or -1 if it is missing.
    """
    is_loaded = F.col("status") == LOADED
    text = F.col("csv_text")
    indices = F.transform(
        F.lit(list(CELL_COLUMNS)),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    validated = (
        _with_header(files)
        .withColumn("names", F.transform("header", standard_name_of))
        .withColumns(
            {"status": _file_status(), "places": indices, "width": F.size("names")}
        )
        .withColumn("refused_text", F.when(~is_loaded, text))
    )
    lines = F.posexplode_outer(F.when(is_loaded, csv_text.numbered_lines(text))).alias(
        "position", "entry"
    )
    parse_error = F.when(F.isnull("fields"), "broken_quoting").when(
        F.size("fields") != F.col("width"), "field_count"
    )
    return (
        validated.select(
            *FILE_COLUMNS, "status", "places", "width", "refused_text", lines
        )
        .withColumn("fields", csv_text.parse_fields(F.col("entry.line")))
        .withColumn("fault", F.when(is_loaded, parse_error))
    )


def _with_header(files: DataFrame) -> DataFrame:
    raw_headers = files.withColumn("header", csv_text.header_line(F.col("csv_text")))
    return raw_headers.withColumn("header", csv_text.parse_fields(F.col("header")))


def _file_status() -> Column:
    column_names = F.col("names")
    dataset_name = F.col("dataset")
    required_columns = F.coalesce(
        *[
            F.when(dataset_name == dataset.name, F.lit(list(dataset.required)))
            for dataset in DATASETS
        ]
    )
    return (
        F.when(required_columns.isNull(), "unknown_dataset")
        .when(column_names.isNull(), "empty")
        .when(
            F.size(F.array_distinct(column_names)) < F.size(column_names),
            "duplicate_column",
        )
        .when(
            F.size(F.array_except(required_columns, column_names)) > 0, "missing_column"
        )
        .otherwise(LOADED)
    )
