"""Materialize the steps of multi-pass operators, so that losing an executor only recomputes the current step."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.batches import configure_arrow_batch_size
from tallyhouse.sources import storage

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame in a shared scratch directory, which is deleted on exit.

    A step's shuffle files are never read after its table is written, so eager shuffle cleanup is enabled.
    Use ``storage.checkpoint`` for results that must outlive the context.
    """
    configure_arrow_batch_size(spark)
    step_ids = count()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with storage.scratch_folder(spark, purpose) as scratch_dir:
            yield lambda df: storage.store(df, f"{scratch_dir}/{next(step_ids)}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def run_materialized_stages(
    df: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]], purpose: str
) -> DataFrame:
    """Run stages in order, materializing each as Parquet. Delete each intermediate table once the next is written."""
    spark = df.sparkSession
    with ExitStack() as cleanup_stack:
        previous_stack = ExitStack()
        for stage in stages[:-1]:
            current_stack = cleanup_stack.enter_context(ExitStack())
            df = storage.store(
                stage(df),
                f"{current_stack.enter_context(storage.scratch_folder(spark, purpose))}/rows",
            )
            previous_stack.close()
            previous_stack = current_stack
        return storage.store(stages[-1](df), storage.new_work_folder(spark, purpose))
