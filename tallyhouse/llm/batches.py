"""Apply NumPy and Arrow functions to a DataFrame's text in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a batch size.

    Spark defaults to 64 MB batches, and each task holds several times that outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split items into contiguous slices of at most ``target_size``, not counting each slice's last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def map_column_slices(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to slices of ``columns`` as an Arrow UDF. The first column sizes the slices and must be non-null.

    The UDF is marked nondeterministic only to stop Spark from re-evaluating it for each reference.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in (batch.flatten() for batch in batches):
            for row_slice in slice_by_size(_element_sizes(arrays[0])):
                yield func(*[array[row_slice] for array in arrays])

    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        F.struct(*columns)
    )


def map_frame_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of ``df``, sized by its ``text`` column. ``func`` returns arrays by column name."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(_element_sizes(batch["text"])):
                yield pa.record_batch(func(batch[row_slice]))

    return df.mapInArrow(process_batches, schema)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` gives each value's row and must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its class definition. Workers cache it across tasks."""
    configure_arrow_batch_size(spark)
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where the object's class cannot be imported."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _element_sizes(array: pa.Array) -> np.ndarray:
    return (pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length)(
        array
    ).to_numpy()
