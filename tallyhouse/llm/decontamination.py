"""Detect benchmark contamination using spaced seeds, which tolerate word substitutions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. For any two substitutions in
a 13-word window, at least one of the two masks avoids both, so every such window shares a seed with its source.
Document seeds are joined with benchmark seeds, and each hit is verified by comparing the surrounding words.
Case and punctuation are ignored.

The corpus is never shuffled. The benchmark is indexed and broadcast in blocks of bounded size, and each block
takes one pass over the corpus; common benchmarks fit in one block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    list_array,
    map_column_slices,
    broadcast_model,
    struct_array,
)
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.words import MULTIPLIER, HashIndex, Words, mix64
from tallyhouse.sources import storage

SEED_MASKS = ("1101111", "110010111")
WINDOW_WORDS = 13
MAX_SUBSTITUTIONS = 2
MIN_ITEM_WORDS = 8
BLOCK_BYTES = 8 << 20

_OVERLAPS_TYPE = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, n_words: bigint>>"
)
_CONTEXT_OFFSETS = np.arange(1 - WINDOW_WORDS, WINDOW_WORDS)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_substitutions: int = MAX_SUBSTITUTIONS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag, the ``item_ids`` of matching ``benchmark`` items, and the ``overlaps`` with them.

    A document matches an item if a window of ``WINDOW_WORDS`` words from each differs in at most ``max_substitutions``
    positions. Shorter items must match exactly and in full. Null items and those under ``MIN_ITEM_WORDS`` are ignored.
    Each overlap has ``item_id``, ``start`` and ``end`` (zero-based code point offsets in the document) and ``n_words``.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Duplicate items count once, and a null
    ``item_id`` is reported as null. Documents are checked independently; empty input gives empty output.
    """
    if not 0 <= max_substitutions <= MAX_SUBSTITUTIONS:
        raise ValueError(
            f"The masks find up to {MAX_SUBSTITUTIONS} substitutions, not {max_substitutions}"
        )
    result = docs.withColumn("overlaps", F.array().cast(_OVERLAPS_TYPE))
    for block_idx, items in enumerate(_partition_benchmark(benchmark, block_bytes)):
        # Checkpoint the previous pass so that executors hold only one block in memory at a time.
        result = storage.checkpoint(result) if block_idx else result
        index = broadcast_model(docs.sparkSession, SeedIndex(items, max_substitutions))
        result = result.withColumn(
            "overlaps", F.sort_array(F.array_union("overlaps", _find_overlaps(index)))
        )
    return result.withColumns(
        {
            "contaminated": F.size("overlaps") > 0,
            "item_ids": F.array_distinct("overlaps.item_id"),
        }
    )


class SeedIndex:
    """Index of the word hashes and seed start positions for one block of benchmark items."""

    def __init__(self, items: pa.Table, max_substitutions: int):
        words = Words.folded(items["text"].combine_chunks())
        ids = pc.dictionary_encode(
            items["item_id"].combine_chunks(), null_encoding="encode"
        )
        self.ids = ids.dictionary
        self.id_numbers = ids.indices.to_numpy()
        self.hashes = words.hashes
        self.owners = words.owners
        self.bounds = words.bounds
        self.substitutions = max_substitutions
        self.seeds = {}
        for mask in SEED_MASKS:
            starts = words.runs(len(mask))
            self.seeds[mask] = (
                HashIndex(_seed_hashes(words.hashes, mask)[starts]),
                starts,
            )

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """Return the maximal spans of each text that are covered by verified windows of a single item."""
        words = Words.folded(texts)
        runs = [np.empty((3, 0), np.int64)]
        for mask, (index, starts) in self.seeds.items():
            for positions, entries in index.matches(_seed_hashes(words.hashes, mask)):
                runs.append(
                    _merge_overlapping_runs(
                        self._verified(words, positions, starts[entries])
                    )
                )
        runs = _merge_overlapping_runs(np.hstack(runs))
        id_codes, starts, stops = runs[:, np.argsort(runs[1], kind="stable")]
        char_starts, char_ends = words.character_spans(starts, stops)
        overlaps = struct_array(
            item_id=self.ids.take(id_codes),
            start=char_starts,
            end=char_ends,
            n_words=stops - starts,
        )
        return list_array(words.owners[starts], overlaps, len(texts))

    def _verified(
        self, words: Words, positions: np.ndarray, item_positions: np.ndarray
    ) -> np.ndarray:
        """Verify the windows around seed hits and return the matches as rows of encoded item ids, starts and stops."""
        item_indices = self.owners[item_positions]
        text_hashes, is_in_text = _context_windows(
            words.hashes, words.bounds, words.owners[positions], positions
        )
        item_hashes, is_in_item = _context_windows(
            self.hashes, self.bounds, item_indices, item_positions
        )
        is_in_bounds = is_in_text & is_in_item
        is_equal = is_in_bounds & (text_hashes == item_hashes)

        match_counts = sliding_window_view(is_equal, WINDOW_WORDS, axis=1).sum(axis=2)
        is_match = is_in_bounds[:, :WINDOW_WORDS] & is_in_bounds[:, -WINDOW_WORDS:]
        is_match &= match_counts >= WINDOW_WORDS - self.substitutions
        lengths = self.bounds[item_indices + 1] - self.bounds[item_indices]
        is_full_match = (lengths >= MIN_ITEM_WORDS) & (is_equal.sum(axis=1) == lengths)
        is_covered = np.repeat(is_full_match[:, None], len(_CONTEXT_OFFSETS), axis=1)
        for offset in range(WINDOW_WORDS):
            is_covered[:, offset : offset + WINDOW_WORDS] |= is_match
        is_covered &= is_equal

        starts = positions + _CONTEXT_OFFSETS[is_covered.argmax(axis=1)]
        stops = (
            positions + _CONTEXT_OFFSETS[::-1][is_covered[:, ::-1].argmax(axis=1)] + 1
        )
        return np.array([self.id_numbers[item_indices], starts, stops])[
            :, is_covered.any(axis=1)
        ]


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into blocks of up to roughly ``block_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = -(
        -(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    )
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        ).toArrow()
        if len(block):
            yield block


def _find_overlaps(index: Broadcast) -> Column:
    return map_column_slices(
        lambda texts: index.value.overlaps(texts), _OVERLAPS_TYPE, text_or_empty()
    )


def _seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash the seed starting at each word. Seeds that cross a text boundary are rejected during verification."""
    seeds = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds = seeds * MULTIPLIER + hashes[offset : offset + len(seeds)]
    return mix64(seeds).view(np.int64)


def _context_windows(
    hashes: np.ndarray, bounds: np.ndarray, text_idx: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the word hashes around each position and a mask of those within the same text."""
    indices = positions[:, None] + _CONTEXT_OFFSETS
    return hashes.take(indices, mode="clip"), (indices >= bounds[text_idx, None]) & (
        indices < bounds[text_idx + 1, None]
    )


def _merge_overlapping_runs(runs: np.ndarray) -> np.ndarray:
    """Merge the overlapping runs of each item."""
    if not runs.size:
        return runs
    id_codes, starts, stops = runs[:, np.lexsort(runs[::-1])]
    offsets = id_codes * (stops.max() + 1)
    group_starts = np.flatnonzero(
        np.append(
            True, (starts + offsets)[1:] >= np.maximum.accumulate(stops + offsets)[:-1]
        )
    )
    return np.array(
        [
            id_codes[group_starts],
            starts[group_starts],
            np.maximum.reduceat(stops, group_starts),
        ]
    )
