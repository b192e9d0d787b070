"""Cluster near-duplicates with an exact self-join on the Jaccard similarity of word shingles.

Sets are compared in size-banded tiles with bitmap signatures (see ``jaccard_tiles``). All other steps only prune
tiles that can't contain a similar pair, so that the cost scales with corpus size rather than quadratically:

1. Deduplicate identical texts.
2. Filter out texts with too many unique shingles to be similar to any other. Counting a third of the hash range rules
   out most texts. For the rest, all shingles are counted and only the shared ones are kept.
3. Group the remaining texts into families by size band and minimum shingle hash. Two families are compared only if
   their bands are equal or adjacent and they share one of their rarest shingles, which similar sets always do
   (prefix filtering).
4. Partition large families into blocks, and first compare each block with just one other. This connects most of a
   large cluster at linear cost. The remaining tiles are then built only for sets that are still unconnected.

Shingles are compared by 64-bit hashes. No step caps candidates or collects more than a block in one place.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import list_array, map_frame_slices
from tallyhouse.llm.columns import (
    unique_column_name,
    text_or_empty,
    join_document_results,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jaccard_tiles import (
    block_counts,
    tile_link_counts,
    tile_links,
    join_block_counts,
)
from tallyhouse.llm.steps import Store, stored_steps
from tallyhouse.llm.words import WHITESPACE_CHARS, Words
from tallyhouse.operators.frames import null_safe_join
from tallyhouse.sources import storage

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
BLOCK_SHINGLES = 1 << 15

# Fraction of the hash range to screen first, as a multiple of the maximum allowed Jaccard distance.
_SCREENING_RATIO = 1.6
_BLOCKS_PER_PARENT = 16
_NARROW_BAND_RATIO = 1.02


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the document's connected component.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's set holds its distinct n-grams of
    ``shingle_words`` words, or its whole word sequence if that is shorter. Two texts are linked if their Jaccard
    similarity is at least ``percent`` / 100. ``block_shingles`` controls the tile size and does not affect the result.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row. Exact duplicates add no cost,
    but every pair of distinct near-duplicates must then be compared, which is quadratic in the cluster size.

    A text that is null or has no words has 0 shingles and no links. Duplicate rows count as separate documents.
    Rows with null ids are linked as usual, but ``component_id`` is null only if all ids in the component are null.
    Empty input gives empty output.
    """

    def build_result(cluster: Column) -> Column:
        component_id = F.coalesce(cluster["component_id"], "doc_id").alias(
            "component_id"
        )
        link_cols = (
            [F.coalesce(cluster["links"], F.lit(0)).alias("n_links")]
            if count_links
            else []
        )
        return F.struct(
            F.coalesce(cluster["size"], F.lit(0)).alias("n_shingles"),
            component_id,
            *link_cols,
        )

    clusters = _cluster_texts(docs, shingle_words, percent, block_shingles, count_links)
    return join_document_results(
        docs, {"digest": _digest()}, clusters.drop("is_first"), build_result
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the row with the minimum ``doc_id`` in each ``group_near_duplicates`` component, unchanged.

    Null ids sort last, and only one row is kept on ties. Rows without words have no links and are all kept.
    """
    digest_col = unique_column_name(docs, "digest")
    rank_col = unique_column_name(docs, "place")
    clusters = _cluster_texts(docs, shingle_words, percent, block_shingles)
    canonical_digests = clusters.filter("is_first").select(
        F.col("digest").alias(digest_col)
    )
    # Spark applies the window limit within each task first, so a heavily duplicated text does not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(digest_col).orderBy(F.asc_nulls_last("doc_id"))
    )
    ranked = (
        docs.filter(_has_words())
        .withColumn(digest_col, _digest())
        .withColumn(rank_col, row_number)
    )
    deduplicated = ranked.filter(F.col(rank_col) == 1).join(
        canonical_digests, digest_col, "left_semi"
    )
    return deduplicated.drop(digest_col, rank_col).union(docs.filter(~_has_words()))


def _cluster_texts(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    block_shingles: int,
    count_links: bool = False,
) -> DataFrame:
    """Cluster the distinct texts that contain words.

    Return one row per text with ``digest``, ``size``, ``component_id``, ``is_first`` (whether it is the component's
    canonical text) and, if ``count_links`` is set, ``links``.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word or more, and percent must be from 1 to 100"
        )
    with stored_steps(docs.sparkSession, "jaccard-join") as store:
        texts = store(
            docs.filter(_has_words())
            .select(_digest().alias("digest"), "doc_id", text_or_empty().alias("text"))
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.first("text").alias("text"),
                F.count("*").alias("copies"),
            )
            .withColumn("text_no", F.monotonically_increasing_id())
        )
        sets = store(
            _prefilter_shingle_sets(
                texts.select("text_no", "text"), shingle_words, percent, store
            )
        )
        members = store(_shared_shingles(sets, percent))
        roots = _find_component_roots(members, percent, block_shingles, store)

        sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "digest")
        nodes = store(
            texts.drop("text")
            .join(sets.drop("shingles"), "text_no")
            .join(roots, "text_no", "left")
            .select(
                F.coalesce("root", "text_no").alias("root"),
                "size",
                sort_key.alias("rank"),
            )
        )
        clusters = null_safe_join(
            nodes,
            nodes.groupBy("root").agg(F.min("rank").alias("first")),
            ["root"],
            "inner",
        )
        clusters = clusters.selectExpr(
            "rank.digest",
            "size",
            "first.doc_id AS component_id",
            "rank = first AS is_first",
        )
        if count_links:
            clusters = clusters.join(
                _count_links_per_text(texts, members, percent, block_shingles, store),
                "digest",
            )
        return storage.checkpoint(clusters)


def _prefilter_shingle_sets(
    texts: DataFrame, shingle_words: int, percent: int, store: Store
) -> DataFrame:
    """Return each text's set ``size`` and ``shingles``, left empty if screening finds too many unique to that text."""
    screened_fraction = min(_SCREENING_RATIO * (100 - percent) / 100, 1)
    max_screened_hash = min(int(screened_fraction * 2**64) - 2**63, 2**63 - 1)

    def screen_shingles(batch: pa.RecordBatch) -> dict:
        text_idx, shingles = _shingle_sets(batch["text"], shingle_words)
        is_screened = shingles <= max_screened_hash
        return {
            "shingle": shingles[is_screened],
            "text_no": batch["text_no"].take(text_idx[is_screened]),
        }

    def build_candidate_sets(batch: pa.RecordBatch) -> dict:
        text_idx, shingles = _shingle_sets(batch["text"], shingle_words)
        sizes = np.bincount(text_idx, minlength=len(batch))
        is_candidate = (
            100 * (sizes - batch["own"].fill_null(0).to_numpy()) >= percent * sizes
        )[text_idx]
        candidate_sets = list_array(
            text_idx[is_candidate], shingles[is_candidate], len(batch)
        )
        return {"text_no": batch["text_no"], "size": sizes, "shingles": candidate_sets}

    unique_counts = store(
        map_frame_slices(texts, screen_shingles, "shingle bigint, text_no bigint")
        .groupBy("shingle")
        .agg(F.count("*").alias("texts"), F.min("text_no").alias("text_no"))
        .filter("texts = 1")
        .groupBy("text_no")
        .agg(F.count("*").alias("own"))
    )
    schema = "text_no bigint, size bigint, shingles array<bigint>"
    return map_frame_slices(
        texts.join(unique_counts, "text_no", "left"), build_candidate_sets, schema
    )


def _shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Keep texts with enough shared ``shingles``, sort those rarest first, and add the size ``band`` and ``family``."""
    exploded = sets.select("text_no", "size", F.explode("shingles").alias("shingle"))
    shared = (
        exploded.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    )
    # Bands are slightly wider than the maximum size ratio of similar sets, so rounding can't put them two bands apart.
    band = F.floor(F.ln("size") / math.log(100.1 / percent))
    return (
        null_safe_join(exploded, shared, ["shingle"], "inner")
        .groupBy("text_no", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("texts", "shingle")))["shingle"].alias(
                "shingles"
            )
        )
        .filter(100 * F.size("shingles").cast("long") >= percent * F.col("size"))
        .withColumns(
            {
                "band": band,
                "family": F.xxhash64(F.array_min("shingles"), band),
                "label": F.col("text_no"),
            }
        )
    )


def _candidate_family_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return the family pairs (``one``, ``other``) that pass prefix filtering, including self-pairs.

    The rarest common shingle of two similar sets must appear early enough in both to allow the required overlap.
    That is ``percent`` of the larger set, and a higher fraction of the smaller, since the union is at least as large.
    """
    suffix_length = F.col("shared") - F.col("place")
    exploded = members.withColumn("shared", F.size("shingles").cast("long")).select(
        "family",
        "band",
        "size",
        "shared",
        F.posexplode("shingles").alias("place", "shingle"),
    )
    index_prefix = exploded.filter(
        (100 + percent) * suffix_length >= 2 * percent * F.col("size")
    )
    probe_prefix = exploded.filter(100 * suffix_length >= percent * F.col("size"))
    smaller = index_prefix.select(
        "shingle", F.explode(F.array("band", F.col("band") + 1)).alias("band"), "family"
    )
    larger = probe_prefix.select("shingle", "band", F.col("family").alias("partner"))
    pairs = smaller.distinct().join(larger.distinct(), ["shingle", "band"])
    return pairs.selectExpr(
        "least(family, partner) AS one", "greatest(family, partner) AS other"
    ).distinct()


def _find_component_roots(
    members: DataFrame, percent: int, block_shingles: int, store: Store
) -> DataFrame:
    """Map each non-root ``text_no`` to its ``root``, the minimum ``text_no`` in its connected component."""
    families = store(block_counts(members, percent, block_shingles))
    pairs = store(
        join_block_counts(_candidate_family_pairs(members, percent), families)
    )
    roots = connected_components(
        store(tile_links(members, families, pairs, _single_partner_block, percent)),
        store,
    )

    pending_pairs = pairs.filter("smaller.blocks > 1").selectExpr(
        "larger.family AS one", "smaller.family AS other"
    )
    if not pending_pairs.isEmpty():
        members, pairs = _split_unconnected_families(
            members, pending_pairs, roots, block_shingles, store
        )
        families = store(block_counts(members, percent, block_shingles))
        links = tile_links(
            members,
            families,
            join_block_counts(pairs, families),
            _all_partner_blocks,
            percent,
        )
        roots = connected_components(store(roots.union(links)), store)
    return roots.withColumnRenamed("node", "text_no")


def _count_links_per_text(
    texts: DataFrame,
    members: DataFrame,
    percent: int,
    block_shingles: int,
    store: Store,
) -> DataFrame:
    """Count the ``links`` per document for each ``digest``, including both exact duplicates and near-duplicates."""
    families = store(block_counts(members, percent, block_shingles))
    pairs = store(
        join_block_counts(_candidate_family_pairs(members, percent), families)
    )
    weighted = members.join(texts.select("text_no", "copies"), "text_no")
    counts = tile_link_counts(
        weighted, families, pairs, _all_partner_blocks, percent
    ).withColumnRenamed("label", "text_no")
    return texts.join(counts, "text_no", "left").selectExpr(
        "digest", "copies - 1 + coalesce(links, 0) AS links"
    )


def _single_partner_block(block: Column) -> Column:
    parent = F.floor(block / _BLOCKS_PER_PARENT)
    return F.array(
        F.when(F.expr("larger = smaller"), parent).otherwise(
            block % F.col("smaller.blocks")
        )
    )


def _all_partner_blocks(block: Column) -> Column:
    return F.sequence(
        F.lit(0),
        F.when(F.expr("larger = smaller"), block).otherwise(
            F.col("smaller.blocks") - 1
        ),
    )


def _split_unconnected_families(
    members: DataFrame,
    pairs: DataFrame,
    roots: DataFrame,
    block_shingles: int,
    store: Store,
) -> tuple[DataFrame, DataFrame]:
    """Split each paired family into its large components and a remainder, and pair the unconnected subfamilies.

    Subfamilies are also split into narrow size bands, so that the size filter prunes texts that only share a passage.
    """
    paired_families = pairs.select(
        F.explode(F.array("one", "other")).alias("family")
    ).distinct()
    labelled = (
        null_safe_join(members, paired_families, ["family"], "left_semi")
        .join(roots.withColumnRenamed("node", "text_no"), "text_no", "left")
        .withColumn("label", F.coalesce("root", "text_no"))
    )
    core_label = F.when(
        2 * F.sum(F.size("shingles")) >= block_shingles, F.col("label")
    ).alias("core")
    components = store(labelled.groupBy("family", "label").agg(core_label))
    split_key = F.xxhash64("family", "core", F.floor(F.log(_NARROW_BAND_RATIO, "size")))
    split = store(
        labelled.join(components, ["family", "label"]).withColumns(
            {"whole": F.col("family"), "family": split_key}
        )
    )
    subfamilies = split.select(
        "whole", F.struct("family", "core").alias("part")
    ).distinct()
    for side in ("one", "other"):
        pairs = pairs.join(subfamilies.toDF(side, f"{side}_part"), side)
    unconnected = pairs.filter(
        "(one_part.core = other_part.core) IS NOT TRUE AND (one != other OR one_part <= other_part)"
    )
    return split, unconnected.selectExpr(
        "one_part.family AS one", "other_part.family AS other"
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and shingle hashes, deduplicated within each text."""
    text_idx, shingles = Words.between_blanks(pc.ascii_lower(texts)).shingles(
        shingle_words
    )
    for text_shingles in np.split(
        shingles, np.searchsorted(text_idx, np.arange(1, len(texts)))
    ):
        text_shingles.sort()
    is_first = np.ones(len(text_idx), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[is_first], shingles[is_first]


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _has_words() -> Column:
    return text_or_empty().rlike(f"[^{WHITESPACE_CHARS}]")
