"""Remove duplicate passages from a corpus using relative Lempel-Ziv parsing against indexed blocks.

Each window of words has an anchor (minimizer): its 8-gram with the minimum hash. Consecutive windows that share an
anchor form a block, so identical windows always fall in blocks with the same anchor hash. Using this as an index:

1. List the blocks without their text, roughly one per 15 words. Blocks with a unique anchor contain no duplicates.
2. Treat a block that occurs more than once as a single factor, and mark all of it as a duplicate.
3. Group the distinct blocks that share an anchor into a reference. Fetch the text of only these blocks and factorize
   them against each other (see ``factoring``).
4. Split skewed anchors, which have many distinct blocks, into several references. A window with no match in its own
   reference is looked up among the distinct windows of the others, so splitting misses no duplicates.

Words and blocks are compared by 64-bit hashes. Texts are shuffled twice: to fetch blocks and to remove spans.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    list_array,
    map_column_slices,
    map_frame_slices,
    slice_by_size,
    struct_array,
)
from tallyhouse.llm.columns import text_or_empty, join_document_results
from tallyhouse.llm.factoring import find_duplicate_runs, longest_match_lengths
from tallyhouse.llm.steps import Store, stored_steps
from tallyhouse.llm.words import Words, concat_ranges
from tallyhouse.operators.frames import null_safe_join, union_all
from tallyhouse.sources import storage

WINDOW_WORDS = 35
BLOCKS_PER_REFERENCE = 256

_ANCHOR_WORDS = 8
_BLOCKS_PER_BATCH = 2048
_LOW_BITS = (1 << 32) - 1
# Documents are keyed by hashes of both ID and text, so IDs may be null or duplicated.
_DOC_KEY = ["id_hash", "text_hash"]
_SPAN_COLUMNS = [*_DOC_KEY, "first", "length"]
_SPAN_SCHEMA = "id_hash int, text_hash bigint, first int, length int"
_RESULT_TYPE = """struct<text: string, n_words: bigint, n_removed: bigint,
    removed_spans: array<struct<start: bigint, end: bigint>>>"""


def remove_repeated_passages(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    blocks_per_reference: int = BLOCKS_PER_REFERENCE,
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window_size`` words that also occurs elsewhere in the input.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed along with
    their trailing whitespace, including repeats within one text. Adds ``n_words`` (the original word count),
    ``n_removed`` and ``removed_spans`` (zero-based code point offsets into the original text).
    ``blocks_per_reference`` controls the size of each unit of work and does not affect the result.

    Texts that are null, empty or shorter than the window are unchanged. Each row is a separate document regardless of
    ``doc_id``, so repeated rows count as duplicates. Empty input yields empty output.
    """
    if window_size < 1:
        raise ValueError(f"The window needs a word or more, not {window_size}")
    join_keys = {"id_hash": F.hash("doc_id"), "text_hash": F.xxhash64(text_or_empty())}
    texts = docs.select(
        *[value.alias(name) for name, value in join_keys.items()],
        text_or_empty().alias("text"),
    )
    with stored_steps(docs.sparkSession, "substring-dedup") as materialize:
        duplicate_spans = storage.checkpoint(
            _merge_spans_per_document(
                _find_duplicate_spans(
                    texts, window_size, blocks_per_reference, materialize
                )
            )
        )

    def build_result(doc_spans: Column) -> Column:
        return map_column_slices(
            _remove_spans,
            _RESULT_TYPE,
            text_or_empty(),
            F.isnull("text"),
            doc_spans["spans"],
        )

    return join_document_results(docs, join_keys, duplicate_spans, build_result)


def _find_duplicate_spans(
    texts: DataFrame, window_size: int, blocks_per_reference: int, materialize: Store
) -> DataFrame:
    """Return possibly overlapping word spans that together cover all the text to remove."""
    content_key = ["anchor", "digest"]
    blocks = materialize(
        map_frame_slices(
            texts,
            lambda batch: _split_into_blocks(batch, window_size),
            f"{_SPAN_SCHEMA}, anchor long, digest long",
        )
    )
    candidates = materialize(
        null_safe_join(
            blocks, _duplicate_keys(blocks, "anchor"), ["anchor"], "left_semi"
        )
    )
    representative_span = F.min(F.struct(*_SPAN_COLUMNS)).alias("at")
    distinct_blocks = materialize(
        candidates.groupBy(*content_key).agg(
            F.count("*").alias("copies"), representative_span
        )
    )
    duplicate_blocks = candidates.join(
        distinct_blocks.filter("copies > 1"), content_key, "left_semi"
    )

    n_parts = F.ceil(F.col("count") / blocks_per_reference)
    part_id = F.pmod("digest", n_parts).alias("part")
    request = F.struct(
        "anchor", part_id, (n_parts > 1).alias("is_split"), "first", "length"
    )
    requests = (
        null_safe_join(
            distinct_blocks,
            _duplicate_keys(distinct_blocks, "anchor"),
            ["anchor"],
            "inner",
        )
        .select("*", "at.*")
        .groupBy(*_DOC_KEY)
        .agg(F.collect_list(request).alias("requests"))
    )
    schema = f"{_SPAN_SCHEMA}, anchor long, part long, is_split boolean, text string"
    references = (
        map_frame_slices(
            null_safe_join(texts, requests, _DOC_KEY, "inner"),
            _fetch_block_texts,
            schema,
        )
        .groupBy("anchor", "part", "is_split")
        .agg(F.collect_set(F.struct(*_DOC_KEY, "first", "text")).alias("blocks"))
    )
    schema = f"{_SPAN_SCHEMA}, anchor long, digest long, is_duplicate boolean"
    parsed = materialize(
        references.mapInArrow(
            lambda batches: _parse_references(batches, window_size), schema
        )
    )

    windows = parsed.filter("digest IS NOT NULL")
    cross_part_duplicates = null_safe_join(
        windows.filter("NOT is_duplicate"),
        _duplicate_keys(windows, *content_key),
        content_key,
        "left_semi",
    )
    return union_all(
        spans.select(*_SPAN_COLUMNS)
        for spans in (
            duplicate_blocks,
            parsed.filter("digest IS NULL"),
            cross_part_duplicates,
        )
    )


def _merge_spans_per_document(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` and collect them into one row per document."""
    doc_window = Window.partitionBy(*_DOC_KEY).orderBy("first", "length")
    stop = F.col("first") + F.col("length")
    max_previous_stop = F.max(stop).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("follows_gap", F.col("first") > max_previous_stop)
        .withColumn("passage", F.count_if("follows_gap").over(doc_window))
        .groupBy(*_DOC_KEY, "passage")
        .agg(
            F.struct(
                F.min("first").alias("first"),
                (F.max(stop) - F.min("first")).alias("length"),
            ).alias("span")
        )
        .groupBy(*_DOC_KEY)
        .agg(F.collect_list("span").alias("spans"))
    )


def _duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1")


def _split_into_blocks(batch: pa.RecordBatch, window_size: int) -> dict:
    """Split texts into blocks. Each window belongs to exactly one block, and identical windows never share one."""
    words = Words.between_blanks(batch["text"])
    anchor_words = min(_ANCHOR_WORDS, window_size)
    positions = np.arange(len(words) - anchor_words + 1)
    window_starts = words.runs(window_size)
    hashes = words.hash_runs(positions, anchor_words)
    # Pack the position into the low bits so the minimum hash carries its location and ties go to the leftmost.
    anchors = (
        _moving_minimum(
            hashes & ~_LOW_BITS | positions, window_size - anchor_words + 1
        )[window_starts]
        & _LOW_BITS
    )
    block_boundaries = np.flatnonzero(np.diff(anchors, prepend=-1))
    starts = window_starts[block_boundaries]
    lengths = np.diff(block_boundaries, append=len(window_starts)) + window_size - 1
    hash_columns = {
        "anchor": hashes[anchors[block_boundaries]],
        "digest": words.hash_runs(starts, lengths),
    }
    return _span_columns(batch, words, starts, lengths) | hash_columns


def _moving_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _fetch_block_texts(batch: pa.RecordBatch) -> dict:
    """Return the requested blocks with their text."""
    words = Words.between_blanks(batch["text"])
    requests = batch["requests"].flatten()
    starts, stops = _span_bounds(words, batch["requests"])
    data = words.data.tobytes()
    texts = [
        data[start:end]
        for start, end in zip(
            words.starts[starts].tolist(), words.ends[stops - 1].tolist()
        )
    ]
    reference_columns = {
        name: requests.field(name) for name in ("anchor", "part", "is_split")
    }
    return (
        _span_columns(batch, words, starts, stops - starts)
        | reference_columns
        | {"text": pa.array(texts, pa.string())}
    )


def _parse_references(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans within references, plus the distinct windows of split references with their ``digest``."""
    for batch in batches:
        for batch_slice in slice_by_size(
            pc.list_value_length(batch["blocks"]).to_numpy(), _BLOCKS_PER_BATCH
        ):
            references = batch[batch_slice]
            blocks = pa.RecordBatch.from_struct_array(references["blocks"].flatten())
            words = Words.between_blanks(blocks["text"])
            word_to_reference = _parent_indices(references["blocks"])[words.owners]
            match_lengths = longest_match_lengths(words)
            starts, stops = find_duplicate_runs(words, match_lengths, window_size)

            window_starts = words.runs(window_size)
            window_starts = window_starts[
                np.asarray(references["is_split"])[word_to_reference[window_starts]]
            ]
            window_starts = window_starts[
                np.unique(
                    words.hash_runs(window_starts, window_size), return_index=True
                )[1]
            ]

            is_duplicate_run = np.arange(len(starts) + len(window_starts)) < len(starts)
            starts, lengths = np.append(starts, window_starts), np.append(
                stops - starts, np.full(len(window_starts), window_size)
            )
            columns = _span_columns(blocks, words, starts, lengths)
            columns["first"] += blocks["first"].to_numpy()[words.owners[starts]]
            columns["anchor"] = references["anchor"].take(word_to_reference[starts])
            columns["digest"] = pa.array(
                words.hash_runs(starts, lengths), mask=is_duplicate_run
            )
            yield pa.record_batch(
                columns | {"is_duplicate": match_lengths[starts] >= window_size}
            )


def _remove_spans(texts: pa.Array, is_null: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = Words.between_blanks(texts)
    starts, stops = words.merge_runs(*_span_bounds(words, spans))
    row_indices = words.owners[starts]

    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[stops],
            words.offsets[row_indices + 1],
        )
        - byte_starts
    )
    bytes_removed_before = np.append(0, np.cumsum(byte_lengths))[
        np.searchsorted(row_indices, np.arange(len(texts) + 1))
    ]
    offsets = (words.offsets - bytes_removed_before).astype(np.int32)
    data = np.delete(words.data, concat_ranges(byte_starts, byte_lengths))
    deduplicated = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
    )

    start, end = words.character_spans(starts, stops)
    return struct_array(
        text=pc.if_else(is_null, None, deduplicated),
        n_words=words.counts,
        n_removed=np.bincount(row_indices, stops - starts, len(texts)).astype(np.int64),
        removed_spans=list_array(
            row_indices, struct_array(start=start, end=end), len(texts)
        ),
    )


def _span_columns(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    """Build the columns for word spans: document key, word offset within the document, and length."""
    row_indices = words.owners[starts]
    position_columns = {
        "first": (starts - words.bounds[row_indices]).astype(np.int32),
        "length": lengths.astype(np.int32),
    }
    return {name: batch[name].take(row_indices) for name in _DOC_KEY} | position_columns


def _span_bounds(words: Words, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-document spans to batch-level start and stop word indices."""
    flat_spans = spans.flatten()
    starts = words.bounds[_parent_indices(spans)] + flat_spans.field("first").to_numpy()
    return starts, starts + flat_spans.field("length").to_numpy()


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
