import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.llm.token_counts import EDITS_TYPE, TokenTree, apply_edits, count_tokens
from tests.llm.corpus import make_documents_df, collect_sorted, generate_words, text

TEXTS = st.text("aelst' \n0.é", max_size=80)


@settings(deadline=None, max_examples=300)
@given(
    TEXTS,
    st.lists(st.tuples(st.integers(0, 80), st.integers(0, 20), TEXTS), max_size=6),
    st.integers(1, 8),
)
def test_incremental_count_matches_tiktoken_after_edits(
    vocabulary, tiktoken_ids, sample, edits, leaf_characters
):
    tree = TokenTree.of(sample, vocabulary, leaf_characters)
    for start, length, replacement in edits:
        start, end = min(start, len(sample)), min(start + length, len(sample))
        tree.replace(sample, start, end, replacement, vocabulary, leaf_characters)
        sample = sample[:start] + replacement + sample[end:]
        assert (tree.characters[1], tree.tokens[1]) == (
            len(sample),
            len(tiktoken_ids(sample)),
        )


def test_persisted_tree_avoids_full_reencoding(
    spark, vocabulary, tiktoken_ids, tmp_path
):
    long_text = text(generate_words(1, 200_000))
    count_tokens(make_documents_df(spark, [long_text]), vocabulary).write.parquet(
        f"{tmp_path}/counted"
    )
    edits = F.expr("array(struct(700000, 9, 'new words'), struct(0, 0, ' '))")
    row = apply_edits(
        spark.read.parquet(f"{tmp_path}/counted"), edits, vocabulary
    ).first()
    assert row.text == f" {long_text[:700000]}new words{long_text[700009:]}"
    assert row.n_tokens == len(tiktoken_ids(row.text)) and row.n_reencoded_chars < 1200


def test_handles_edge_case_edits(spark, vocabulary, tiktoken_ids):
    cases = [
        (None, [(5, 5, "born")], "born"),
        ("", None, ""),
        ("as it was", [None, (None, 2, "x")], "as it was"),
        ("cut to size", [(-3, 7, None), (3, 99, "fit")], "to fit"),
        ("one place", [(3, None, "a"), (3, -4, "b")], "oneba place"),
        ("all gone", [(0, 8, "")], ""),
    ]
    docs = spark.createDataFrame(
        [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)],
        f"doc_id long, text string, edits {EDITS_TYPE}",
    )
    rows = collect_sorted(
        apply_edits(count_tokens(docs, vocabulary), F.col("edits"), vocabulary)
    )
    assert [(row.text, row.n_tokens) for row in rows] == [
        (expected, len(tiktoken_ids(expected))) for *_, expected in cases
    ]


@pytest.mark.parametrize("earlier", ["one", "a b c d e f g"])
def test_rebuilds_tree_when_text_changes(spark, vocabulary, earlier):
    stale = count_tokens(make_documents_df(spark, [earlier]), vocabulary).withColumn(
        "text", F.lit("one two three")
    )
    assert apply_edits(stale, F.lit(None), vocabulary).first().n_tokens == 3


def test_rebuilds_tree_when_vocabulary_changes(spark, vocabulary):
    byte_vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)})
    stale = count_tokens(make_documents_df(spark, ["one two three"]), byte_vocabulary)
    assert apply_edits(stale, F.lit(None), vocabulary).first().n_tokens == 3


def test_reuses_edited_tree_without_rebuilding(spark, vocabulary):
    edited = apply_edits(
        make_documents_df(spark, ["one"]),
        F.expr("array(struct(3, 0, ' two'))"),
        vocabulary,
    )
    with_sentinel = edited.withColumn(
        "token_tree", F.col("token_tree").withField("tokens", F.lit([0, 99]))
    )
    assert apply_edits(with_sentinel, F.lit(None), vocabulary).first().n_tokens == 99


def test_counts_and_edits_in_one_pass(spark, vocabulary):
    docs = make_documents_df(spark, ["one two three"]).withColumn(
        "token_tree", F.lit("no tree")
    )
    row = apply_edits(docs, F.expr("array(struct(3, 4, ''))"), vocabulary).first()
    assert (row.text, row.n_tokens_before, row.n_tokens) == ("one three", 3, 2)
