"""Write datasets for downstream tools, one directory per dataset.

CSV output has a header, RFC 4180 quoting, ISO dates and empty fields for nulls. Use Parquet for large outputs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import quote_identifier
from tallyhouse.sources import storage

# Without charToEscapeQuoteEscaping, Spark's reader treats a NUL character next to a quote as an escape and drops it.
RFC_4180 = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Supported output formats, with the options shared by the writer and the reader.
OUTPUT_FORMATS = {
    "csv": {
        **RFC_4180,
        "lineSep": "\n",
        "dateFormat": "yyyy-MM-dd",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "FAILFAST",
    },
    "parquet": {},
}

# Name prefixes of Spark's data files, success markers, checksums and staging directories.
_SPARK_FILE_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)


def write_dataset(
    frame: DataFrame, folder: str, file_format: str = "csv", replace: bool = False
) -> DataFrame:
    """Write ``frame`` to ``folder``, preserving row order, and read it back.

    The directory must not exist unless ``replace`` is set. Even then, a directory containing anything other
    than Spark output is rejected, so that a wrong path cannot delete unrelated files.
    """
    spark = frame.sparkSession
    options = OUTPUT_FORMATS[file_format]
    unrelated = [
        name
        for name in storage.matching(spark, folder, "*")
        if not name.startswith(_SPARK_FILE_PREFIXES)
    ]
    if unrelated or storage.is_file(spark, folder):
        raise FileExistsError(
            f"{folder} is not written, because {min(unrelated, default='it')} is no part of a dataset"
        )
    output_df = _with_plain_decimals(frame) if file_format == "csv" else frame
    output_df.write.mode("overwrite" if replace else "error").format(
        file_format
    ).options(**options).save(folder)
    return (
        spark.read.schema(frame.schema)
        .format(file_format)
        .options(**options)
        .load(storage.escape_glob(folder))
    )


def _with_plain_decimals(frame: DataFrame) -> DataFrame:
    """Cast decimals to strings, since the CSV writer would format a zero with scale 8 as ``0E-8``."""
    decimal_cols = [name for name, dtype in frame.dtypes if dtype.startswith("decimal")]
    return frame.withColumns(
        {
            name: F.expr(f"try_cast({quote_identifier(name)} AS string)")
            for name in decimal_cols
        }
    )
