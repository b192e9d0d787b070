import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.queries import document_toxicity, read_table
from tallyhouse.llm.toxicity import KneserNey, fit_toxicity, score_toxicity
from tests.llm.corpus import make_documents_df, collect_sorted, generate_words, text

# Synthetic insults used only for testing.
INSULTS = ["grobber", "grobbest", "snarf", "wuzzock"]


def generate_toxic_words(seed, count):
    rng = random.Random(seed)
    return [
        rng.choice(INSULTS) if pos % 20 == 7 else word
        for pos, word in enumerate(generate_words(seed, count))
    ]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        text(generate_toxic_words(seed, 60) if seed < 30 else generate_words(seed, 60))
        for seed in range(150)
    ]
    duplicates = [text(generate_toxic_words(0, 60))] * 300
    label_values = [*[int(seed < 30) for seed in range(150)], *[1] * 300, 1, 1, None]
    edge_case_labels = [(None, 1), (0, 0), (999, 1), (40, 0)]
    docs = make_documents_df(spark, [*texts, *duplicates, None, "", "snarf"])
    return fit_toxicity(
        docs, labels(spark, [*enumerate(label_values), *edge_case_labels])
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 26), st.integers(0, 9)), st.sampled_from([None, 0])
)
def test_probabilities_sum_to_one_in_every_context(counts, catch_all_symbol):
    model = KneserNey(
        np.array(list(counts), np.int64),
        np.array(list(counts.values()), np.int64),
        3,
        catch_all_symbol,
    )
    probabilities = model.probabilities(np.arange(27))
    assert probabilities.min() > 0 and probabilities.reshape(9, 3).sum(
        axis=1
    ) == pytest.approx(1)


def test_backoff_uses_continuation_counts():
    model = KneserNey(np.array([0b000, 0b001, 0b101]), np.array([8, 1, 1]), 2)
    bigram_prob = (2 - 0.75 + 0.75 * 2 * 0.5) / 3
    assert model.probabilities(np.array([0b001, 0b111])) == pytest.approx(
        [(1 - 0.75 + 0.75 * 2 * bigram_prob) / 9, 0.5]
    )


def test_backoff_uses_raw_counts_for_catch_all_symbol():
    model = KneserNey(
        np.array([0b000, 0b001, 0b101]), np.array([8, 1, 1]), 2, collective=0
    )
    assert model.probabilities(np.array([0b110, 0b111])) == pytest.approx([0.8, 0.2])


def test_flags_insult_sequences_unseen_in_training(spark, model):
    sequences = [INSULTS, ["snarf"] * 30, INSULTS * 5]
    texts = [text(sequence) for sequence in sequences] + [
        text(generate_words(507, 20), sequence, generate_words(508, 20))
        for sequence in sequences
    ]
    assert [
        row.predicted
        for row in collect_sorted(
            score_toxicity(make_documents_df(spark, texts), model)
        )
    ] == [1] * 6


def test_classifies_unseen_texts_of_any_length(spark, model):
    toxic = [
        generate_toxic_words(500, 20),
        generate_words(501, 20_000) + generate_toxic_words(502, 200_000),
        [*generate_words(503, 9), "GROBBINGLY!"],
    ]
    non_toxic = [
        generate_words(504, 3),
        generate_words(505, 200_000),
        [*generate_words(506, 5000), "snarf"],
        generate_words(0, 60),
    ]
    rows = collect_sorted(
        score_toxicity(make_documents_df(spark, map(text, toxic + non_toxic)), model)
    )
    assert [row.predicted for row in rows] == [1, 1, 1, 0, 0, 0, 0]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_texts_without_words_score_zero(spark, model):
    result = score_toxicity(make_documents_df(spark, [None, "", "?! "]), model).select(
        "score", "predicted", "margin"
    )
    assert result.collect() == [(0, 0, 0)] * 3


@pytest.mark.parametrize("marks", [[], [(0, 1), (1, 1)]])
def test_scores_zero_unless_trained_on_both_classes(spark, marks):
    docs = make_documents_df(spark, ["snarf", "wuzzock"])
    assert [
        row.score
        for row in score_toxicity(
            docs, fit_toxicity(docs, labels(spark, marks))
        ).collect()
    ] == [0, 0]


def test_held_out_accuracy(spark, medium_dir):
    ground_truth = read_table(spark, medium_dir, "labels")
    rows = (
        document_toxicity(spark, medium_dir)
        .join(ground_truth, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)
    assert (
        sum(row.predicted for row in rows if row.toxic)
        >= 0.6 * sum(row.toxic for row in rows)
        > 0
    )
