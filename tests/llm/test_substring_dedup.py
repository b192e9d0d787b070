import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.cross_checks import DEDUPLICATED_PASSAGES
from tallyhouse.llm.factoring import (
    find_duplicate_runs,
    greedy_factorize,
    longest_match_lengths,
)
from tallyhouse.llm.queries import deduplicated_passages
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.words import Words
from tests.llm.corpus import (
    assert_matches_statement,
    make_documents_df,
    collect_sorted,
    generate_words,
    replace_words,
    text,
)


def deduplicate_by_brute_force(texts, window):
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    duplicate_starts = [
        [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        for ngrams in ngrams_by_doc
    ]
    removed_by_doc = [
        {start + offset for start in starts for offset in range(window)}
        for starts in duplicate_starts
    ]
    return [
        [word for pos, word in enumerate(words) if pos not in removed]
        for words, removed in zip(texts, removed_by_doc)
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=12), min_size=1, max_size=4))
def test_longest_match_lengths_match_brute_force(blocks):
    suffixes = [block[start:] for block in blocks for start in range(len(block))]
    expected = [
        max(
            size
            for size in range(len(suffix) + 1)
            if not size or sum(s.startswith(suffix[:size]) for s in suffixes) > 1
        )
        for suffix in suffixes
    ]
    assert (
        longest_match_lengths(
            Words.between_blanks(pa.array(map(" ".join, blocks)))
        ).tolist()
        == expected
    )


def test_detects_duplicate_spanning_factor_boundary():
    blocks = Words.between_blanks(pa.array(["a b c d e", "a b c", "b c d e"]))
    match_lengths = longest_match_lengths(blocks)
    assert greedy_factorize(blocks, match_lengths).tolist() == [0, 3, 5, 8]
    assert [
        bounds.tolist() for bounds in find_duplicate_runs(blocks, match_lengths, 4)
    ] == [[1, 8], [5, 12]]


@pytest.mark.parametrize(
    ("window", "blocks_per_reference"), [(35, 256), (35, 2), (12, 3), (3, 256)]
)
def test_deduplicated_text_matches_brute_force(
    spark, concurrently, window, blocks_per_reference
):
    def check(window, blocks_per_reference):
        rng = random.Random(window)
        passage = generate_words(0, 70)
        texts = [
            generate_words(seed, 9) + passage[rng.randrange(25) : rng.randrange(35, 70)]
            for seed in range(1, 30)
        ]
        texts += [
            generate_words(seed % 37, 14)
            + passage[:20]
            + generate_words(seed % 37 + 50, 4)
            + [str(seed)]
            for seed in range(50)
        ]
        texts += [
            replace_words(
                generate_words(99, 200), set(rng.sample(range(200), 6)), prefix
            )
            for prefix in "pqr"
        ]
        texts += [rng.choices("ab", k=90) for _ in range(3)] + [
            ["la"] * window,
            ["do", "re", "mi"] * 60,
        ]
        texts += [
            generate_words(extra, 5) + [f"w{extra}"] * (window + extra)
            for extra in range(1, 9)
        ]
        rows = collect_sorted(
            remove_repeated_passages(
                make_documents_df(spark, map(text, texts)), window, blocks_per_reference
            )
        )
        assert [row.text.split() for row in rows] == deduplicate_by_brute_force(
            texts, window
        )
        assert [row.n_words - row.n_removed for row in rows] == [
            len(row.text.split()) for row in rows
        ]

    concurrently(check)


def test_handles_edge_case_rows(spark):
    passage = generate_words(1, 35)
    short_text = text(generate_words(2, 34))
    duplicated_text = text(generate_words(3, 40))
    long_prefix = text(generate_words(4, 200_000))
    rows = [
        (1, "né\t" + "\n ".join(passage) + "\r\nend ", "né\tend "),
        (1, f"{long_prefix} {text(passage)}", f"{long_prefix} "),
        (2, text(passage).upper(), text(passage).upper()),
        *[(None, duplicated_text, "")] * 2,
        *[(3, short_text, short_text)] * 2,
        (None, None, None),
        (4, "", ""),
        (5, "la " * 200_000, ""),
    ]
    deduplicated = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string, expected string")
    ).collect()
    assert len(deduplicated) == len(rows) and all(
        row.text == row.expected for row in deduplicated
    )
    (first,) = [row for row in deduplicated if row.text == "né\tend "]
    assert (first.n_words, first.n_removed, first.removed_spans) == (
        37,
        35,
        [(3, len(rows[0][1]) - 6)],
    )


def test_corpus_results_match_reference_sql(spark, medium_dir):
    assert_matches_statement(
        deduplicated_passages(spark, medium_dir), medium_dir, DEDUPLICATED_PASSAGES
    )
