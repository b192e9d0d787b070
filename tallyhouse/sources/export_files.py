"""Read the files of one export, allowing for differences in columns and header spelling between files.

The schema is never taken from a single file. Batch reads merge the columns of all files, and streaming reads also
include all declared columns. A missing optional column is read as null; a missing required column fails the job
with an error naming the file and the column.
"""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tallyhouse.functions.cells import quote_identifier
from tallyhouse.functions.headers import normalize_header, header_aliases
from tallyhouse.sources import storage
from tallyhouse.sources.datasets import Dataset
from tallyhouse.sources.outputs import RFC_4180

# Supported formats in lookup order, with their reader options. None of them infers types.
FORMATS = {
    "parquet": {"mergeSchema": True},
    "orc": {"mergeSchema": True},
    "csv": RFC_4180 | {"enforceSchema": False, "mode": "FAILFAST"},
    "json": {"primitivesAsString": True, "mode": "FAILFAST"},
}

# Default that Spark fills in when a Parquet or ORC file lacks a column, to distinguish that from a null value.
_MISSING_SENTINEL = "\uffffabsent"


class MissingExportError(FileNotFoundError):
    """Raised when an export is missing from the data directory."""


class ExportSchemaError(ValueError):
    """Raised when an export is missing a required column or has a duplicate column."""


class ExportFiles:
    """Reader for the file or directory ``<name>.<format>`` in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._spark = spark
        self._format = next(
            (
                fmt
                for fmt in FORMATS
                if storage.exists(spark, f"{data_dir}/{name}.{fmt}")
            ),
            None,
        )
        if self._format is None:
            raise MissingExportError(
                f"{name} is missing from {data_dir} (looked for {', '.join(FORMATS)})"
            )
        self._path = f"{data_dir}/{name}.{self._format}"

    def as_delivered(
        self, paths: list[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given files (all by default), keeping their source headers."""
        return self._spark.read.load(
            paths or self._path, self._format, schema, **FORMATS[self._format]
        )

    def read(self, dataset: Dataset, position: str | None = None) -> DataFrame:
        """Read all files with a merged schema, naming each column after the first header found for it.

        If no file has the column named by ``position``, it is added as a sort key that reflects file order.
        """
        dfs, headers = [], {}
        for paths in self._by_header() if self._format == "csv" else [None]:
            mapping = _HeaderMapping(
                self.as_delivered(paths).schema, dataset, self._format
            )
            if paths and (
                missing := [
                    name for name in dataset.required if name not in mapping.spellings
                ]
            ):
                raise ExportSchemaError(
                    f"{min(paths)} lacks required columns: {', '.join(missing)}"
                )
            extra = (
                [_position_in_files().alias(position)]
                if position and position not in mapping.spellings
                else []
            )
            dfs.append(
                self.as_delivered(paths, mapping.schema()).select(
                    *mapping.values(), *extra
                )
            )
            headers = {
                name: aliases[0] for name, aliases in mapping.spellings.items()
            } | headers
        merged_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
        return merged_df.toDF(*[headers.get(name, name) for name in merged_df.columns])

    def stream(self, dataset: Dataset, files_per_batch: int) -> DataFrame:
        """Stream incoming files with canonical column names. The directory may still be empty.

        Headers may match those of the existing files or any of the ``header_aliases``. Spark reads CSV columns
        by position, though, so a CSV file fails the stream unless its header matches the earlier files.
        """
        is_file = storage.is_file(self._spark, self._path)
        has_files = is_file or storage.matching(self._spark, self._path, "[!_.]*")
        mapping = _HeaderMapping(
            self.as_delivered().schema if has_files else StructType(),
            dataset,
            self._format,
        )
        for field in StructType.fromDDL(dataset.schema):
            if self._format != "csv":
                mapping.expect(field.name, header_aliases(field.name), field.dataType)
            elif not has_files:
                mapping.expect(field.name, [field.name], field.dataType)
        reader = self._spark.readStream.schema(mapping.schema()).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file source needs a directory or a glob, so pass a single file as a glob that matches only that file.
        pattern = f"{self._path[:-1]}[{self._path[-1]}]" if is_file else self._path
        return reader.load(
            pattern, format=self._format, **FORMATS[self._format]
        ).select(*mapping.values())

    def _by_header(self) -> list[list[str] | None]:
        """Group the CSV file paths by header line."""
        lines_df = self._spark.read.text(self._path).filter(
            "_metadata.file_block_start = 0 AND trim(value) != ''"
        )
        headers_df = lines_df.groupBy(F.col("_metadata.file_path")).agg(
            F.first("value").alias("header")
        )
        groups = headers_df.groupBy("header").agg(F.collect_list("file_path")).collect()
        return [
            [storage.escape_glob(storage.uri_to_path(uri)) for uri in uris]
            for _, uris in sorted(groups)
        ] or [None]


class _HeaderMapping:
    """Mapping from canonical column names to the source headers to read."""

    def __init__(self, source_schema: StructType, dataset: Dataset, file_format: str):
        self._dataset = dataset
        self._has_footers = file_format in ("parquet", "orc")
        self._types = {field.name: field.dataType for field in source_schema}
        self.spellings: dict[str, list[str]] = defaultdict(list)
        for header in self._types:
            self.spellings[normalize_header(header)].append(header)

    def expect(self, name: str, headers: list[str], data_type: DataType) -> None:
        """Add headers that no file has yet to the read schema. Spark matches them case-insensitively."""
        for header in headers:
            if header not in map(str.lower, self._types):
                self._types[header] = data_type
                self.spellings[name].append(header)

    def schema(self) -> StructType:
        """Build the read schema."""
        tracked = {
            header
            for name, headers in self.spellings.items()
            if self._is_watched(name)
            for header in headers
        }
        default = {"EXISTS_DEFAULT": f"'{_MISSING_SENTINEL}'"}
        metadata = {
            header: default if header in tracked else {} for header in self._types
        }
        return StructType(
            [
                StructField(header, dtype, True, metadata[header])
                for header, dtype in self._types.items()
            ]
        )

    def values(self) -> list[Column]:
        """Return one expression per canonical column, reading whichever alias the row's source file has."""
        return [
            F.expr(self._value(name)).alias(name, metadata={})
            for name in self.spellings
        ]

    def _value(self, name: str) -> str:
        headers = [quote_identifier(header) for header in self.spellings[name]]
        if not self._is_watched(name):
            present_count = " + ".join(
                f"int({header} IS NOT NULL)" for header in headers
            )
            on_duplicate = f"if({present_count} > 1, {self._refusal('has more than one column for', name)}, NULL)"
            return (
                headers[0]
                if len(headers) == 1
                else f"coalesce({on_duplicate}, {', '.join(headers)})"
            )
        present_count = " + ".join(
            f"int({header} IS DISTINCT FROM '{_MISSING_SENTINEL}')"
            for header in headers
        )
        candidates = ", ".join(
            f"if({header} = '{_MISSING_SENTINEL}', NULL, {header})"
            for header in headers
        )
        on_missing = (
            self._refusal("lacks the required column", name)
            if name in self._dataset.required
            else "NULL"
        )
        on_duplicate = self._refusal("has more than one column for", name)
        return f"CASE {present_count} WHEN 1 THEN coalesce({candidates}) WHEN 0 THEN {on_missing} ELSE {on_duplicate} END"

    def _is_watched(self, name: str) -> bool:
        """Return whether tracking the column's presence per file is both necessary and possible."""
        headers = self.spellings[name]
        needs_tracking = len(headers) > 1 or name in self._dataset.required
        return (
            needs_tracking
            and self._has_footers
            and all(self._types[header] == StringType() for header in headers)
        )

    @staticmethod
    def _refusal(reason: str, name: str) -> str:
        return f"raise_error(_metadata.file_path || ' {reason} {name}')"


def _position_in_files() -> Column:
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
