import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.spot_signatures import (
    ANCHORS,
    jaccard_similarity,
    signatures,
    with_fingerprints,
)
from tests.llm.corpus import make_documents_df, collect_sorted, generate_words, text


def generate_anchored_words(seed, count):
    rng = random.Random(seed)
    return [
        rng.choice(["the", "is", "of", "und", word, word, word])
        for word in generate_words(seed, count)
    ]


def reference_spot_signatures(words):
    chains = [
        (word, *[w for w in words[pos:] if w not in ANCHORS][:2])
        for pos, word in enumerate(words)
    ]
    return {chain for chain in chains if chain[0] in ANCHORS and len(chain) > 1}


def compute_similarities(spark, pairs, threshold):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    signatures_df = pairs_df.withColumns(
        {name: signatures(F.col(name)) for name in pairs_df.columns}
    )
    return [
        value
        for (value,) in signatures_df.select(
            jaccard_similarity(F.col("one"), F.col("other"), threshold)
        ).collect()
    ]


@pytest.mark.parametrize("floor", [0.1, 0.5, 1.0])
def test_pruning_preserves_similarities_at_or_above_threshold(spark, floor):
    base = generate_anchored_words(1, 300)
    variants = [
        base[:n_shared] + generate_anchored_words(n_shared, n_added)
        for n_shared in range(10, 301, 29)
        for n_added in (0, 40, 900)
    ]
    exact = [
        len(reference_spot_signatures(base) & reference_spot_signatures(variant))
        / len(reference_spot_signatures(base) | reference_spot_signatures(variant))
        for variant in variants
    ]
    actual = compute_similarities(
        spark, [(text(base), text(variant)) for variant in variants], floor
    )
    assert actual == [value if value >= floor else 0 for value in exact]


def test_similarity_of_edge_case_texts(spark):
    long_text = text(generate_anchored_words(2, 200_000))
    cases = [
        (None, "", 1),
        ("", "the end", 0),
        (
            "Home | News: The storm, of course, passed.",
            "Menu\nthe STORM of course passed | Contact",
            1,
        ),
        ("no anchors here", "no anchors here", 1),
        ("no anchors here", "nothing like them", 0),
        (
            text(generate_words(4, 25), ["the", "end"]),
            text(generate_words(5, 25), ["the", "end"]),
            0,
        ),
        (
            text(generate_words(4, 24), ["the", "end"]),
            text(generate_words(5, 24), ["the", "end"]),
            1,
        ),
        ("?!", "?!", 1),
        ("?!", "--", 0),
        (long_text, long_text, 1),
        (long_text, long_text[:1000], 0),
    ]
    assert compute_similarities(spark, [case[:2] for case in cases], 0.1) == [
        case[2] for case in cases
    ]


def test_fingerprints_hex_encode_signatures_without_python_udfs(spark):
    result = with_fingerprints(
        make_documents_df(spark, [text(generate_anchored_words(3, 500))] * 2 + [None])
    )
    first, second, empty = collect_sorted(result)
    assert [int(part, 16) for part in first.fingerprint.split()] == [
        value % 2**32 for value in first.signatures
    ]
    assert (first.fingerprint, first.length_partition) == (second.fingerprint, 2)
    assert (empty.fingerprint, empty.signatures, empty.length_partition) == ("", [], 0)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
