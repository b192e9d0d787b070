"""Load delivered CSV files into staging tables and quarantine rejected files and lines with a reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.deliveries import (
    BAD_LINES,
    FILE_COLUMNS,
    FILES,
    LOADED,
    RECORD_SCHEMA,
    split_into_records,
)
from tallyhouse.operators.frames import summarize
from tallyhouse.sources.datasets import Dataset
from tallyhouse.sources.stored_tables import BatchTable


class StagingArea:
    """Storage for the six staging tables, malformed lines and the file registry under one directory.

    All are partitions of a single table (``batch=<n>/destination=<name>``), so a load reads and parses
    each file once and commits its rows and its registry entry atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._records = BatchTable(
            spark, path, RECORD_SCHEMA, partition_by="destination"
        )

    def load(self, files_df: DataFrame) -> None:
        """Load files as a new batch, skipping any whose ``file_id`` is already in the registry."""
        if self.batches():
            files_df = files_df.join(
                self._destination(FILES).select("file_id"), "file_id", "left_anti"
            )
            if files_df.isEmpty():
                return
        self._records.append(self._records.next_batch(), split_into_records(files_df))

    def batches(self) -> list[int]:
        """Return the committed batch IDs, which start at 1."""
        return self._records.batches()

    def table(
        self, dataset: Dataset, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Return a dataset's valid rows as raw strings, with their source file and line number."""
        staged_df = self._destination(dataset.name, batch_ids)
        return staged_df.select(*dataset.cells, "load_date", "file_id", "line_number")

    def refused_files(self) -> DataFrame:
        """Return rejected files with their rejection reason and full contents."""
        rejected_df = self._destination(FILES).filter(F.col("status") != LOADED)
        return rejected_df.selectExpr(
            *FILE_COLUMNS, "status AS reason", "text AS csv_text"
        )

    def bad_lines(self) -> DataFrame:
        """Return lines from loaded files that could not be parsed against their header, with the reason."""
        malformed_df = self._destination(BAD_LINES)
        return malformed_df.selectExpr(
            *FILE_COLUMNS, "line_number", "status AS reason", "text AS line"
        )

    def report(self) -> DataFrame:
        """Return each file's load status and its counts of valid and malformed rows."""
        destination = F.col("destination")
        counts_df = summarize(
            self._records.read(),
            ["file_id", "dataset", "destination", "status"],
            rows=F.count("*"),
        )
        return summarize(
            counts_df,
            ["file_id", "dataset"],
            status=F.max(F.when(destination == FILES, F.col("status"))),
            good_rows=sum_or_zero(
                F.when(~destination.isin(FILES, BAD_LINES), F.col("rows"))
            ),
            bad_rows=sum_or_zero(F.when(destination == BAD_LINES, F.col("rows"))),
        )

    def _destination(
        self, name: str, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        return self._records.read(batch_ids).filter(F.col("destination") == name)
