import random
from itertools import combinations

import pytest

from tallyhouse.llm.decontamination import (
    SEED_MASKS,
    MAX_SUBSTITUTIONS,
    MIN_ITEM_WORDS,
    WINDOW_WORDS,
    find_contamination,
)
from tallyhouse.llm.queries import benchmark_contamination, read_table
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    generate_words,
    replace_words,
    text,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def is_contaminated_by(words, item, substitutions):
    width, max_mismatches = (
        (WINDOW_WORDS, substitutions) if len(item) >= WINDOW_WORDS else (len(item), 0)
    )
    return len(item) >= MIN_ITEM_WORDS and any(
        sum(
            a != b
            for a, b in zip(words[doc_start : doc_start + width], item[item_start:])
        )
        <= max_mismatches
        for doc_start in range(len(words) - width + 1)
        for item_start in range(len(item) - width + 1)
    )


def test_seed_masks_tolerate_all_substitution_patterns():
    for substituted in combinations(range(WINDOW_WORDS), MAX_SUBSTITUTIONS):
        assert any(
            all(
                bit == "0" or pos not in substituted
                for pos, bit in enumerate(mask, start)
            )
            for mask in SEED_MASKS
            for start in range(WINDOW_WORDS - len(mask) + 1)
        )


@pytest.mark.parametrize(
    ("substitutions", "block_bytes"), [(2, 1 << 20), (2, 150), (0, 1 << 20)]
)
def test_item_ids_match_brute_force(spark, substitutions, block_bytes):
    rng = random.Random(5)
    items = [rng.choices("abc", k=rng.randint(5, 25)) for _ in range(12)]
    texts = [
        rng.choices("abc", k=rng.randint(0, 30)) + rng.choice(items)[:length]
        for length in range(20)
    ] * 2
    texts = [
        replace_words(words, {rng.randrange(50), rng.randrange(50)}) for words in texts
    ]
    docs = make_documents_df(spark, map(text, texts))
    benchmark = make_benchmark_df(spark, enumerate(map(text, items)))
    expected = [
        [
            item_id
            for item_id, item in enumerate(items)
            if is_contaminated_by(words, item, substitutions)
        ]
        for words in texts
    ]
    assert any(expected) and not all(expected)
    assert [
        row.item_ids
        for row in collect_sorted(
            find_contamination(docs, benchmark, substitutions, block_bytes)
        )
    ] == expected


def test_reports_overlap_spans_and_handles_edge_case_rows(spark):
    item = generate_words(1, 40)
    null_id_item = generate_words(2, 20)
    quoted = ", ".join(replace_words(item, {5, 12, 25})).upper()
    texts = [
        f"é {text(generate_words(3, 200_000))} {quoted}.",
        text(null_id_item),
        None,
        "",
        text(item[:6]),
        text(item[6:15]),
    ]
    benchmark = make_benchmark_df(
        spark,
        [(7, text(item))] * 2
        + [(4, text(item)), (None, text(null_id_item)), (8, None), (9, "")],
    )
    first, second, *clean = collect_sorted(
        find_contamination(make_documents_df(spark, texts).coalesce(1), benchmark)
    )
    spans = [
        (overlap.item_id, first.text[overlap.start : overlap.end], overlap.n_words)
        for overlap in first.overlaps
    ]
    assert spans == [(4, quoted, 40), (7, quoted, 40)]
    assert second.contaminated and second.item_ids == [None]
    assert not any(row.contaminated for row in clean)


@pytest.mark.parametrize("items", [[], [(1, None), (2, "?!")]])
def test_no_contamination_when_benchmark_has_no_words(spark, items):
    assert (
        not find_contamination(
            make_documents_df(spark, [text(generate_words(1, 30))]),
            make_benchmark_df(spark, items),
        )
        .first()
        .contaminated
    )


def test_detects_verbatim_benchmark_items_in_corpus(spark, medium_dir):
    items, docs = (
        read_table(spark, medium_dir, name).collect()
        for name in ("benchmark", "documents")
    )
    verbatim = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    detected = set(
        benchmark_contamination(spark, medium_dir)
        .selectExpr("doc_id", "explode(item_ids)")
        .collect()
    )
    assert verbatim and verbatim <= detected and len(detected) < 0.1 * len(docs)
