"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), as column expressions that run in the JVM.

A signature combines a stopword (the anchor) with the chain of content words that follows it. Anchors are frequent in
prose and rare in menus and banners, so signatures capture a page's content rather than its boilerplate. A
fingerprint is the set of a text's signatures. Sets are partitioned by size, and only sets in the same or adjacent
partitions can meet the similarity threshold.
"""

import math
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import text_or_empty

CHAIN_WORDS = 2
MAX_GAP_WORDS = 24
MIN_SIMILARITY = 0.1

# The most common stopwords in English, German, French and Spanish.
ANCHORS = frozenset(
    """a an the is are was were be been has have had and or of to in on at by for with from as that this it not
    der die das den dem des ein eine ist sind war hat und oder zu von mit auf für im nicht sich als
    le la les un une du est sont était ont et ou de à en dans sur par pour que qui pas
    el los las una del es son fue ha y o con por para se su no al lo""".split()
)


def with_fingerprints(
    docs: DataFrame, min_likeness: float = MIN_SIMILARITY
) -> DataFrame:
    """Add ``signatures``, ``length_partition`` and a ``fingerprint`` string computed from each full text.

    A null or empty text gets no signatures, partition 0 and an empty fingerprint. Identical texts have identical
    fingerprints, even across tables. Empty input yields empty output.
    """
    signatures_col = F.col("signatures")
    return docs.withColumn("signatures", signatures(text_or_empty())).withColumns(
        {
            "length_partition": length_partition(signatures_col, min_likeness),
            "fingerprint": fingerprint(signatures_col),
        }
    )


def signatures(
    text: Column, anchors: Collection[str] = ANCHORS, chain_words: int = CHAIN_WORDS
) -> Column:
    """Return the sorted, distinct 32-bit hashes of a text's signatures, ignoring case and punctuation.

    Chains skip anchors and are truncated at the end of the text. Tables and unsupported languages have few anchors,
    so one incidental sentence could determine their whole fingerprint. To avoid this, each word in a run of more than
    ``MAX_GAP_WORDS`` non-anchor words forms a signature with the words right after it. The same shingling is the
    fallback for texts with no other signatures. A non-empty text with no words is hashed whole, and null is treated
    as empty.
    """
    anchors, text = sorted(anchors), F.coalesce(text, F.lit(""))

    def hash_chain(head: Column, source: Column, start: Column) -> Column:
        return F.hash(
            head, *[F.get(source, start + offset) for offset in range(chain_words)]
        )

    def hash_anchor_chains(
        words: Column, positions: Column, content_words: Column
    ) -> Column:
        def hash_anchor_chain(pos: Column, n_anchors_before: Column) -> Column:
            chain_start = pos - n_anchors_before
            return F.when(
                chain_start < F.size(content_words),
                hash_chain(F.get(words, pos), content_words, chain_start),
            )

        return F.array_compact(F.transform(positions, hash_anchor_chain))

    def hash_shingles(words: Column, start: Column, count: Column) -> Column:
        return F.transform(
            F.sequence(start, start + count - 1),
            lambda pos: hash_chain(F.get(words, pos), words, pos + 1),
        )

    def shingle_gaps(words: Column, positions: Column) -> Column:
        def shingle_gap(left: Column, right: Column) -> Column:
            return F.when(
                right - left - 1 > MAX_GAP_WORDS,
                hash_shingles(words, left + 1, right - left - 1),
            )

        gap_bounds = F.concat(F.array(F.lit(-1)), positions), F.concat(
            positions, F.array(F.size(words))
        )
        return F.flatten(F.array_compact(F.zip_with(*gap_bounds, shingle_gap)))

    def build_signatures(words: Column) -> Column:
        def hash_anchors_and_gaps(positions: Column) -> Column:
            content_words = F.filter(words, lambda word: ~word.isin(anchors))
            return F.concat(
                _let(
                    content_words,
                    lambda content: hash_anchor_chains(words, positions, content),
                ),
                shingle_gaps(words, positions),
            )

        spot_hashes = _let(
            F.array_compact(
                F.transform(words, lambda word, pos: F.when(word.isin(anchors), pos))
            ),
            hash_anchors_and_gaps,
        )
        full_text_signature = F.array_compact(F.array(F.when(text != "", F.hash(text))))
        fallback = F.when(
            F.size(words) > 0, hash_shingles(words, F.lit(0), F.size(words))
        ).otherwise(full_text_signature)
        return _let(
            spot_hashes,
            lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(fallback),
        )

    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.sort_array(F.array_distinct(_let(words, build_signatures)))


def fingerprint(signatures: Column) -> Column:
    """Format signatures as a string of space-separated hexadecimal values."""
    return F.array_join(
        F.transform(
            signatures, lambda value: F.hex(value.cast("long").bitwiseAND(0xFFFFFFFF))
        ),
        " ",
    )


def length_partition(
    signatures: Column, min_likeness: float = MIN_SIMILARITY
) -> Column:
    """Return a set's size-based partition. Sets more than one partition apart have similarity below ``min_likeness``."""
    if not 0 < min_likeness <= 1:
        raise ValueError(
            f"min_likeness must be above 0 and at most 1, not {min_likeness}"
        )
    # Widen partitions slightly so that rounding errors can't separate similar sets at the boundaries.
    return F.floor(
        F.ln(F.greatest(F.size(signatures), F.lit(1))) / math.log(1.001 / min_likeness)
    ).cast("int")


def jaccard_similarity(
    left: Column, right: Column, min_likeness: float = MIN_SIMILARITY
) -> Column:
    """Return the Jaccard similarity of two signature columns, or 0 if it is below ``min_likeness``.

    The intersection is computed only for pairs that pass the partition and size filters. Two empty sets score 1.
    """
    sizes = F.size(left), F.size(right)
    within_one_partition = (
        F.abs(
            length_partition(left, min_likeness) - length_partition(right, min_likeness)
        )
        <= 1
    )
    is_candidate = within_one_partition & (
        F.try_divide(F.least(*sizes), F.greatest(*sizes)) >= min_likeness
    )

    def compute_thresholded_jaccard(intersection_size: Column) -> Column:
        jaccard = F.try_divide(intersection_size, sum(sizes) - intersection_size)
        return F.when(jaccard >= min_likeness, jaccard).otherwise(0.0)

    similarity = _let(
        F.size(F.array_intersect(left, right)), compute_thresholded_jaccard
    )
    return F.when(sum(sizes) == 0, 1.0).when(is_candidate, similarity).otherwise(0.0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it for each element using it."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)
