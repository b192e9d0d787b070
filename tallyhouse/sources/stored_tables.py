"""Append-only Parquet tables written in numbered batches.

Each write attempt goes to a new ``batch=<n>/attempt=<id>`` directory, which is committed once Spark writes its
``_SUCCESS`` marker. Readers therefore never see a partial batch, and nothing is ever overwritten or deleted.
A table supports only one writer at a time.
"""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources import storage

BATCH = "batch"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def get_partition_names(df: DataFrame, column: str) -> set[str]:
    """Return the partition names in ``df`` for a low-cardinality column, such as a month or bucket."""
    values_df = df.select(
        F.coalesce(F.col(column).cast("string"), F.lit(_NULL_PARTITION))
    ).distinct()
    return {f"{column}={value}" for (value,) in values_df.collect()}


class BatchTable:
    """A table to which batches are appended in ascending order of batch ID.

    The table directory is listed once. After that, only the ID following the last known batch is checked.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark = spark
        self.path = path
        self.columns = data_schema.fieldNames()
        self.schema = (
            StructType(list(data_schema)).add(BATCH, "long").add("attempt", "string")
        )
        self.partition_by = partition_by
        self._folders: dict[int, str] = {}
        self._partitions: dict[int, set[str]] = {}

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        while new_batches := self._finished(
            max(self._folders) + 1 if self._folders else "*"
        ):
            self._folders = self._folders | new_batches
        return sorted(self._folders)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 1 for a new table."""
        return max(self.batches(), default=0) + 1

    def partitions(self, batch: int) -> set[str]:
        """Return the names of the non-empty partitions of a committed batch."""
        if batch not in self._partitions:
            self._partitions[batch] = set(
                storage.matching(
                    self.spark, self._folders[batch], f"{self.partition_by}=*"
                )
            )
        return self._partitions[batch]

    def append(self, batch: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch. Do nothing if that batch is already committed."""
        committed = self.batches()
        if batch in committed:
            return
        if committed and committed[-1] > batch:
            raise ValueError(
                f"Batch {batch} comes after a later batch was stored in {self.path}"
            )
        attempt_dir = f"{self.path}/{BATCH}={batch}/attempt={uuid.uuid4()}"
        writer = df.select(*self.columns).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(attempt_dir, partitionBy=self.partition_by)
        self._folders = self._folders | {batch: attempt_dir}

    def read(
        self,
        batches: Sequence[int] | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the given committed batches and partitions (all by default), including the ``batch`` column."""
        committed = self.batches()
        batches = committed if batches is None else batches
        if partitions is None:
            paths = [self._folders[batch] for batch in batches]
        else:
            selected = {
                batch: sorted(self.partitions(batch).intersection(partitions))
                for batch in batches
            }
            paths = [
                f"{self._folders[batch]}/{name}"
                for batch, names in selected.items()
                for name in names
            ]
        if not paths:
            return empty_frame(self.spark, self.schema).drop("attempt")
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(*self.columns, BATCH)

    def _finished(self, pattern: int | str) -> dict[int, str]:
        """Map the batch IDs matching ``pattern`` to the directories of their committed attempts."""
        markers = storage.matching(
            self.spark, self.path, f"{BATCH}={pattern}/*/_SUCCESS"
        )
        attempts = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {
            int(name.split("/")[0].removeprefix(f"{BATCH}=")): f"{self.path}/{name}"
            for name in attempts
        }


class KeyedTable:
    """A merge-on-read table with one current row per key (null-safe). A key must stay in one partition.

    An upsert writes only the changed rows, so its cost scales with the batch and other keys are left
    untouched. Reads take each key's row from the latest batch that contains it. A full snapshot is
    written every ``snapshot_every`` batches, which bounds the number of batches a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        partition_by: str | None = None,
        snapshot_every: int = 20,
    ):
        self.changes = BatchTable(spark, f"{path}/changes", schema, partition_by)
        self.key = list(key)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema, partition_by)
        self._snapshot_every = snapshot_every

    def pending(self, source: BatchTable) -> list[int]:
        """Return the batch IDs of ``source`` not yet upserted into this table, in ascending order."""
        return sorted(set(source.batches()) - set(self.changes.batches()))

    def upsert(self, batch: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. A committed batch is not applied again."""
        self.changes.append(batch, rebalance_for_write(df, self.changes.partition_by))
        _, delta_batches = self._parts()
        if len(delta_batches) >= self._snapshot_every:
            self._snapshots.append(
                delta_batches[-1],
                rebalance_for_write(self.read(), self.changes.partition_by),
            )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default) as of the last committed batch."""
        snapshot, delta_batches = self._parts()
        df = self.changes.read(delta_batches, partitions)
        if snapshot:
            df = df.unionByName(self._snapshots.read(snapshot, partitions))
        if len(delta_batches) + len(snapshot) > 1:
            latest_first = Window.partitionBy(*self.key).orderBy(F.desc(BATCH))
            df = df.withColumn("_age", F.row_number().over(latest_first)).filter(
                "_age = 1"
            )
        return df.select(*self.changes.columns)

    def _parts(self) -> tuple[list[int], list[int]]:
        """Return the batch ID of the latest snapshot, if any, and the IDs of the change batches after it."""
        snapshot = self._snapshots.batches()[-1:]
        return snapshot, [
            batch
            for batch in self.changes.batches()
            if not snapshot or batch > snapshot[0]
        ]


def rebalance_for_write(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance ``df`` so that a small partition is written as one file and a large one is split across tasks."""
    return df.hint("rebalance", partition_by) if partition_by else df
