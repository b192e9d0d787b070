"""Invariants shared by every operator that adds columns to a documents DataFrame."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import group_near_duplicates
from tallyhouse.llm.language_id import fit_languages, identify_languages
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.spot_signatures import with_fingerprints
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.token_counts import apply_edits, count_tokens
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import generate_words, text

# Operators under test, keyed by one of their output columns.
OPERATORS = {
    "lang_pred": lambda docs, _: identify_languages(docs, fit_languages(docs)),
    "decoded": lambda docs, vocabulary: bpe.decode(
        bpe.encode(docs, vocabulary), vocabulary
    ),
    "licenses": lambda docs, _: scan_licenses(docs),
    "n_removed": lambda docs, _: remove_repeated_passages(docs),
    "n_tokens": lambda docs, vocabulary: apply_edits(
        count_tokens(docs, vocabulary), F.lit(None), vocabulary
    ),
    "predicted": lambda docs, _: score_toxicity(
        docs, fit_toxicity(docs, docs.withColumn("toxic", docs.doc_id % 2))
    ),
    "n_shingles": lambda docs, _: group_near_duplicates(docs),
    "overlaps": lambda docs, _: find_contamination(
        docs, docs.withColumn("item_id", docs.doc_id)
    ),
    "fingerprint": lambda docs, _: with_fingerprints(docs),
}
INTERNAL_COLUMN_NAMES = [
    "digest",
    "size",
    "first",
    "spans",
    "count",
    "key",
    "draw",
    "is_toxic",
    "text_hash",
    "a.b",
    "row",
]
INTERNAL_COLUMN_NAMES += [
    "_RESULT",
    "_result_",
    "_found",
    "_digest",
    "_right__digest_",
    "_right__id_hash",
]
TEXTS = [None, "", " \n", "\0", "🙂", text(generate_words(1, 50))]


@pytest.mark.parametrize("copies", [0, 2])
@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_rows_and_unrelated_columns(
    spark, vocabulary, concurrently, added, copies
):
    def check(added, copies):
        rows = [
            (doc_id, sample, lang)
            for sample in TEXTS
            for doc_id, lang in ((None, "aa"), (1, None), (2, "bb"))
        ]
        docs = spark.createDataFrame(
            rows * copies, "doc_id long, text string, lang string"
        )
        docs = docs.withColumns(
            {name: F.lit("mine") for name in [*INTERNAL_COLUMN_NAMES, added]}
        )
        result = OPERATORS[added](docs, vocabulary)
        actual = result.collect()
        assert len(set(result.columns)) == len(result.columns)
        assert Counter((row.doc_id, row.lang) for row in actual) == Counter(
            row[::2] for row in rows * copies
        )
        assert all(
            row[name] == "mine" for row in actual for name in INTERNAL_COLUMN_NAMES
        )
        assert all(row[added] not in (None, "mine") for row in actual)

    concurrently(check)
