import random
import re
import uuid
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.batches import slice_by_size
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.ranges import range_partition_id, sample_split_points
from tallyhouse.llm.steps import run_materialized_stages, stored_steps
from tallyhouse.llm.words import WHITESPACE_CHARS, HashIndex, Words
from tallyhouse.sources import storage


def extract_words(words):
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\0é \t\n\x1c\xa0", max_size=50)
        | st.text("a", min_size=30, max_size=34),
        max_size=6,
    )
)
def test_words_split_on_whitespace_and_hash_by_content(texts):
    words = Words.between_blanks(pa.array(["cut off", *texts])[1:])
    expected = [re.findall(f"[^{WHITESPACE_CHARS}]+", text) for text in texts]
    assert extract_words(words) == expected
    flattened = sum(expected, [])
    assert (
        len(set(flattened))
        == len(set(words.hashes))
        == len(set(zip(flattened, words.hashes)))
    )


def test_folding_normalizes_case_and_strips_punctuation():
    words = Words.folded(pa.array(["“ÄRGER” isn’t\xa0free—V2.0", "東京タワー。ok"]))
    assert extract_words(words) == [
        ["ärger", "isn", "t", "free", "v2", "0"],
        ["東", "京", "タ", "ワ", "ー", "ok"],
    ]
    assert np.transpose(
        words.character_spans(np.array([0, 7]), np.array([2, 9]))
    ).tolist() == [[1, 11], [1, 3]]


def test_ngram_hashes_are_position_independent():
    hashes = (
        Words.between_blanks(pa.array(["a b c", "b a\n b"]))
        .hash_runs(np.array([0, 1, 3, 4]), 2)
        .tolist()
    )
    assert hashes[0] == hashes[3] and len(set(hashes)) == 3


def test_hash_index_returns_all_matches():
    matches = HashIndex(np.array([5, -7, 5])).matches(np.array([1, 5, -7]))
    assert [pair for batch in matches for pair in zip(*batch)] == [
        (1, 0),
        (1, 2),
        (2, 1),
    ]


def test_slices_cover_all_items():
    assert list(slice_by_size(np.array([4, 4, 4, 50, 0, 1]), 8)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 6),
    ]
    assert list(slice_by_size(np.array([], int))) == []


def test_range_partitions_are_balanced_and_independent_of_input_partitioning(spark):
    df = spark.range(4000).selectExpr("id * id AS key")
    split_points = sample_split_points(df, "key", F.lit(1), 400)
    assert (
        split_points == sample_split_points(df.repartition(5), "key", F.lit(1), 400)
        and 6 <= len(split_points) <= 13
    )
    assignments = df.select(
        "key", range_partition_id(F.col("key"), split_points)
    ).collect()
    assert all(
        partition_id == bisect_left(split_points, key)
        for key, partition_id in assignments
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (900, leaf) for leaf in range(100, 300)
    ]
    with stored_steps(spark, "test") as materialize:
        components = connected_components(
            materialize(spark.createDataFrame(edges, "node long, root long")),
            materialize,
        ).collect()
    assert sorted(components) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 300), 900]
    ]


def test_only_final_stage_output_is_retained(spark):
    run_id = uuid.uuid4().hex
    result = run_materialized_stages(
        spark.range(3), [lambda df: df.selectExpr("id * 2 AS id")] * 3, run_id
    )
    assert sorted(result.collect()) == [(0,), (8,), (16,)]
    assert (
        len(storage.matching(spark, storage.get_shared_folder(spark), f"*{run_id}*"))
        == 1
    )
