import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.cross_checks import NEAR_COPY_GROUPS
from tallyhouse.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from tallyhouse.llm.jaccard_tiles import ShingleBlock, spanning_links
from tallyhouse.llm.queries import near_copy_groups
from tests.llm.corpus import (
    assert_matches_statement,
    make_documents_df,
    collect_sorted,
    generate_words,
    replace_words,
    text,
)

SETS = st.sets(st.integers(-4, 4).map(lambda value: 32 * value), min_size=1)


def groups_by_brute_force(texts, width, percent):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        for words in texts
    ]
    component_ids, link_counts = list(range(len(shingle_sets))), Counter()
    for i, j in combinations(range(len(shingle_sets)), 2):
        if 100 * len(shingle_sets[i] & shingle_sets[j]) >= percent * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
            link_counts.update((i, j))
    return [
        (len(shingles), component_ids[doc_id], link_counts[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@settings(deadline=None)
@given(SETS, SETS, st.integers(1, 100))
def test_bitmap_collisions_do_not_affect_matches(left_set, right_set, percent):
    left, right = (
        ShingleBlock(
            np.array([label]),
            np.array([len(shingles)]),
            np.array([0, len(shingles)]),
            np.array(sorted(shingles)),
        )
        for label, shingles in enumerate((left_set, right_set))
    )
    is_similar = 100 * len(left_set & right_set) >= percent * len(left_set | right_set)
    assert spanning_links(left, right, percent) == ({(1, 0)} if is_similar else set())


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"),
    [(5, 80, 30000), (5, 80, 1), (2, 60, 1), (3, 100, 9)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, concurrently, width, percent, block_shingles
):
    def check(width, percent, block_shingles):
        rng = random.Random(percent)
        base = generate_words(1, 120)
        window_source = generate_words(2, 160)
        texts = [
            replace_words(base, set(rng.sample(range(4, 120, 8), rng.randint(3, 6))))
            for _ in range(250)
        ]
        texts += [window_source[start : start + 60] for start in range(0, 100, 5)]
        texts += [
            generate_words(3, length)
            for length in (1, 2, 5, 6, 12, 14, 20, 24, 30, 44, 54, 67)
        ]
        texts += [rng.choices("abc", k=rng.randint(1, 12)) for _ in range(60)]
        rng.shuffle(texts)
        texts += rng.choices(texts, k=40)
        docs = make_documents_df(spark, map(text, texts))
        grouped = group_near_duplicates(
            docs, width, percent, block_shingles, count_links=True
        )
        actual = [
            (row.n_shingles, row.component_id, row.n_links)
            for row in collect_sorted(grouped)
        ]
        assert actual == groups_by_brute_force(texts, width, percent)

    concurrently(check)


def test_handles_edge_case_rows(spark):
    long_text = generate_words(1, 200_000)
    cases = [
        (1, None, 1, True),
        (2, None, 2, True),
        (3, " \n", 3, True),
        (4, "Few\twords", 4, True),
        (5, "few  WORDS ", 4, False),
        (None, "few words", 4, False),
        (6, "Ä", 6, True),
        (7, "ä", 7, True),
        (7, "one id, another text", 7, True),
        (None, "nameless", None, True),
        (9, text(long_text), 8, False),
        (8, text(generate_words(2, 9000), long_text), 8, True),
    ]
    schema = "doc_id long, text string, expected long, stays boolean"
    docs = spark.createDataFrame(cases + [(10, "a repeated row", 10, True)] * 3, schema)
    grouped = group_near_duplicates(docs).collect()
    assert len(grouped) == 15 and all(
        row.component_id == row.expected for row in grouped
    )
    assert sorted(row.n_shingles for row in grouped)[:13] == [0] * 3 + [1] * 10
    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted(deduplicated, key=repr) == sorted(
        docs.filter("stays").distinct().collect(), key=repr
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_link_counts_for_edge_case_rows_and_empty_input(spark, concurrently, copies):
    def check(copies):
        cases = [
            (1, None, 0),
            (2, " ", 0),
            (3, "few words", 3),
            (None, "FEW  words", 3),
            (3, "another text", 1),
        ]
        docs = spark.createDataFrame(
            cases * copies, "doc_id long, text string, links long"
        )
        rows = group_near_duplicates(docs, count_links=True).collect()
        assert len(rows) == len(cases) * copies and all(
            row.n_links == row.links for row in rows
        )

    concurrently(check)


def test_corpus_results_match_reference_sql(spark, medium_dir):
    assert_matches_statement(
        near_copy_groups(spark, medium_dir), medium_dir, NEAR_COPY_GROUPS
    )
