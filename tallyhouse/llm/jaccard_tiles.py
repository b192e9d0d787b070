"""Compare shingle sets in tiles (pairs of blocks) and return links that span each cluster of similar sets.

Each set is hashed into a bitmap. Every bit that differs between two bitmaps implies a shingle that is in only one of
the sets, so the Hamming distance gives an upper bound on the overlap. Only pairs that pass this filter are
intersected. Pairs that are already connected are skipped unless links are being counted.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import concat_ranges
from tallyhouse.operators.frames import null_safe_join, summarize

_BITS_PER_SHINGLE = 4
_MIN_SETS_PER_BLOCK = 8


class ShingleBlock(NamedTuple):
    """A block of sets with their component labels, full sizes, and shared shingles in ascending order.

    ``copies`` is the number of documents per set, and is populated only when counting links.
    """

    labels: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    shingles: np.ndarray
    copies: np.ndarray | None = None

    def member(self, index: int) -> np.ndarray:
        return self.shingles[self.offsets[index] : self.offsets[index + 1]]

    def bitmaps(self, width: int) -> np.ndarray:
        bits = np.zeros((len(self.labels), width), bool)
        set_idx = np.repeat(np.arange(len(self.labels)), np.diff(self.offsets))
        bits[
            set_idx, self.shingles[self.offsets[0] : self.offsets[-1]] & (width - 1)
        ] = True
        return np.packbits(bits, axis=1).view(np.uint64)


def block_counts(members: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Compute the number of ``blocks`` and ``sets``, the minimum set size (``least``) and ``reach`` per ``family``.

    ``reach`` is an upper bound on the size of a similar set, assuming it contains all of a member's shared shingles.
    """
    n_shared = F.size("shingles").cast("long")
    return summarize(
        members,
        ["family"],
        blocks=F.ceil(
            F.least(
                F.sum(n_shared) / block_shingles, F.count("*") / _MIN_SETS_PER_BLOCK
            )
        ),
        sets=F.count("*"),
        least=F.min("size"),
        reach=F.max(F.floor((100 + percent) * n_shared / percent) - F.col("size")),
    )


def join_block_counts(pairs: DataFrame, families: DataFrame) -> DataFrame:
    """Join block counts onto family pairs (``one``, ``other``) and keep the pairs with compatible set sizes.

    Each pair is returned as ``larger`` and ``smaller``, ordered by block count.
    """
    counts = F.struct("blocks", "sets", "least", "reach", "family").alias("counts")
    for side in ("one", "other"):
        pairs = pairs.join(families.select(F.col("family").alias(side), counts), side)
        pairs = pairs.withColumn(side, F.col("counts")).drop("counts")
    candidates = pairs.filter(
        "one.least <= other.reach AND other.least <= one.reach AND (one != other OR one.sets > 1)"
    )
    return candidates.select(
        F.greatest("one", "other").alias("larger"),
        F.least("one", "other").alias("smaller"),
    )


def tile_links(
    members: DataFrame,
    families: DataFrame,
    pairs: DataFrame,
    partners: Callable[[Column], Column],
    percent: int,
) -> DataFrame:
    """Return links from a ``node`` to a smaller ``root`` that connect the labels of similar ``members``.

    For each pair from ``join_block_counts``, every block of the larger family is compared with the blocks of the
    smaller family that ``partners`` selects.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_pairs = zip(_iter_blocks(batch["left"]), _iter_blocks(batch["right"]))
            links = {
                link
                for left, right in block_pairs
                for link in spanning_links(left, right, percent)
            }
            nodes, roots = np.array(list(links), np.int64).reshape(-1, 2).T
            yield pa.record_batch({"node": nodes, "root": roots})

    return (
        _build_tiles(members, families, pairs, partners)
        .mapInArrow(compare_tiles, "node bigint, root bigint")
        .distinct()
    )


def tile_link_counts(
    members: DataFrame,
    families: DataFrame,
    pairs: DataFrame,
    partners: Callable[[Column], Column],
    percent: int,
) -> DataFrame:
    """Compute ``links`` per ``label`` as the total ``copies`` of all other similar members, omitting zero counts.

    Labels must be distinct, and ``partners`` must produce each block pair exactly once. Matching pairs are aggregated
    within their tile and never shuffled.
    """

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block_pairs = zip(_iter_blocks(batch["left"]), _iter_blocks(batch["right"]))
            labels, links = np.hstack(
                [link_counts(left, right, percent) for left, right in block_pairs]
            )
            yield pa.record_batch({"label": labels, "links": links})

    counts = _build_tiles(members, families, pairs, partners, "copies").mapInArrow(
        count_links, "label bigint, links bigint"
    )
    return summarize(counts, ["label"], links=F.sum("links"))


def spanning_links(
    left: ShingleBlock, right: ShingleBlock, percent: int
) -> set[tuple[int, int]]:
    """Connect similar sets across two blocks and pair each non-root label with its component's minimum label."""
    labels = np.concatenate([left.labels, right.labels])
    roots = labels.copy()
    right_roots = roots[len(left.labels) :]
    for i, (is_candidate, min_overlap) in enumerate(
        _bitmap_candidates(left, right, percent)
    ):
        for j in np.flatnonzero(is_candidate & (right_roots != roots[i])):
            low, high = sorted((roots[i], right_roots[j]))
            if (
                low != high
                and np.count_nonzero(_isin_sorted(left.member(i), right.member(j)))
                >= min_overlap[j]
            ):
                roots[roots == high] = low
    return {
        (label, root)
        for label, root in zip(labels.tolist(), roots.tolist())
        if label != root
    }


def link_counts(left: ShingleBlock, right: ShingleBlock, percent: int) -> np.ndarray:
    """Return a row of labels and a row of partial counts that sum to each label's similar documents in this tile."""
    is_self_join = left.labels[0] in right.labels
    left_links = np.zeros_like(left.labels)
    right_links = np.zeros_like(right.labels)
    lengths = np.diff(right.offsets)
    for i, (is_candidate, min_overlap) in enumerate(
        _bitmap_candidates(left, right, percent)
    ):
        candidates = np.flatnonzero(
            is_candidate & (right.labels > left.labels[i])
            if is_self_join
            else is_candidate
        )
        is_common = _isin_sorted(
            right.shingles[
                concat_ranges(right.offsets[candidates], lengths[candidates])
            ],
            left.member(i),
        )
        overlaps = np.bincount(
            np.repeat(candidates, lengths[candidates])[is_common],
            minlength=len(lengths),
        )
        is_linked = overlaps >= min_overlap
        left_links[i] = right.copies[is_linked].sum()
        right_links[is_linked] += left.copies[i]
    counts = np.array(
        [np.append(left.labels, right.labels), np.append(left_links, right_links)]
    )
    return counts[:, counts[1] > 0]


def _build_tiles(
    members: DataFrame,
    families: DataFrame,
    pairs: DataFrame,
    partners: Callable[[Column], Column],
    *extra_cols: str,
) -> DataFrame:
    """Build the ``left`` and ``right`` blocks of each tile as arrays of member structs that include ``extra_cols``."""
    member = F.struct(
        "label", "size", *extra_cols, F.sort_array("shingles").alias("shingles")
    )
    blocks = (
        members.join(families, "family")
        .groupBy("family", F.pmod(F.xxhash64("text_no"), "blocks").alias("block"))
        .agg(F.collect_list(member).alias("sets"))
    )
    tiles = pairs.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("larger.blocks") - 1))
    ).select(
        F.col("larger.family").alias("left_family"),
        F.col("block").alias("left_block"),
        F.col("smaller.family").alias("right_family"),
        F.explode(partners(F.col("block"))).alias("right_block"),
    )
    for side in ("left", "right"):
        join_keys = [f"{side}_family", f"{side}_block"]
        tiles = null_safe_join(tiles, blocks.toDF(*join_keys, side), join_keys, "inner")
    return tiles.select("left", "right")


def _bitmap_candidates(
    left: ShingleBlock, right: ShingleBlock, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each left set, yield a mask of the right sets that pass the bitmap filter and the overlap each requires."""
    left_lengths = np.diff(left.offsets)
    right_lengths = np.diff(right.offsets)
    width = max(
        64,
        1
        << int(
            _BITS_PER_SHINGLE * max(left_lengths.max(), right_lengths.max()) - 1
        ).bit_length(),
    )
    right_bitmaps = right.bitmaps(width)
    for i, bitmap in enumerate(left.bitmaps(width)):
        hamming_distances = np.bitwise_count(right_bitmaps ^ bitmap).sum(
            axis=1, dtype=np.int64
        )
        min_overlap = -(-percent * (left.sizes[i] + right.sizes) // (100 + percent))
        yield (
            left_lengths[i] + right_lengths - hamming_distances
        ) // 2 >= min_overlap, min_overlap


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _iter_blocks(blocks: pa.ListArray) -> Iterator[ShingleBlock]:
    members = pa.RecordBatch.from_struct_array(blocks.values)
    labels = members["label"].to_numpy()
    sizes = members["size"].to_numpy()
    sets = members["shingles"]
    offsets = sets.offsets.to_numpy()
    shingles = sets.values.to_numpy()
    bounds = blocks.offsets.to_numpy()
    copies = members["copies"].to_numpy() if "copies" in members.schema.names else None
    for start, stop in zip(bounds, bounds[1:]):
        block_copies = None if copies is None else copies[start:stop]
        yield ShingleBlock(
            labels[start:stop],
            sizes[start:stop],
            offsets[start : stop + 1],
            shingles,
            block_copies,
        )
