"""Streaming sinks backed by stored tables. Both provide exactly-once semantics across restarts."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.plans.incremental import HistoryTable
from tallyhouse.sources.storage import is_local
from tallyhouse.sources.stored_tables import KeyedTable

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that store their output table and checkpoint under ``path``."""

    def __init__(self, stream_df: DataFrame, path: str):
        self._stream = stream_df
        self._spark = stream_df.sparkSession
        self.checkpoint_path = f"{path}/checkpoint"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or, if unset, stopping after available files."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._writer()
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(**trigger)
        )
        with _local_shuffle_partitions(self._spark):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all currently available files, stop, and return the output table."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer configured with this job's sink."""


class StoreSinkJob(StreamJob):
    """Applies each micro-batch of raw rows to a store as an incremental load.

    Duplicates arrive months after their originals and late rows must be kept, so no watermark could bound the
    deduplication state. The store's history holds the row keys instead, and only the affected months are read.
    """

    def __init__(self, stream_df: DataFrame, path: str, kind: type[HistoryTable]):
        super().__init__(stream_df, path)
        self.store = kind(self._spark, path)

    def read(self) -> DataFrame:
        return self.store.read()

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.foreachBatch(
            lambda batch_df, _: self.store.apply(batch_df)
        )


class UpsertSinkJob(StreamJob):
    """Upserts the updated rows of a streaming aggregation, using the micro-batch ID as the table's batch ID."""

    def __init__(self, stream_df: DataFrame, path: str, key: Sequence[str]):
        super().__init__(stream_df, path)
        self._table = KeyedTable(self._spark, f"{path}/table", stream_df.schema, key)

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._table.changes.batches():
            # The previous run stopped after writing this batch. Consume the rows again so Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch_id, batch_df)


@contextmanager
def _local_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, default to one shuffle partition per core while a query starts and copies the session config.

    Spark never coalesces the partitions of a stateful operator, and a single machine does not need 200 state stores.
    """
    with _QUERY_START_LOCK:
        should_override = (
            is_local(spark)
            and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
        )
        if should_override:
            spark.conf.set(
                _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
            )
        try:
            yield
        finally:
            if should_override:
                spark.conf.unset(_SHUFFLE_PARTITIONS_SETTING)
