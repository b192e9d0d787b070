import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.language_id import CrossParser, fit_languages, identify_languages
from tallyhouse.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    collect_sorted,
    generate_words,
    text,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ung ei ver ke it ö ch ta".split(),
    "cc": "да ни ко пре ст во".split(),
}


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@settings(deadline=None)
@given(st.text("abc", max_size=30), st.text("abcd", min_size=1, max_size=40))
def test_phrase_count_matches_naive_greedy_parse(reference, sample):
    n_phrases, remaining = 0, sample
    while remaining:
        length = max(
            length
            for length in range(len(remaining) + 1)
            if remaining[:length] in reference
        )
        n_phrases, remaining = n_phrases + 1, remaining[max(length, 1) :]
    padded_bytes = np.frombuffer(sample.encode() + b"\xff\xff", np.uint8)[:, None]
    assert CrossParser(reference.encode()).phrases(padded_bytes).tolist() == [n_phrases]


def test_predicts_language_from_full_text(spark):
    rows = [
        (lang, text(generate_words(seed, 80, syllables)))
        for lang, syllables in LANGUAGES.items()
        for seed in range(5)
    ]
    parsers = fit_languages(
        make_labelled_df(spark, [*rows, (None, "zzz"), ("dd", None), ("dd", "12 !")])
    )
    assert sorted(parsers) == list(LANGUAGES)
    mixed_language_text = text(
        generate_words(7, 3000), generate_words(8, 200_000, LANGUAGES["bb"])
    )
    texts = [
        *[
            text(generate_words(9, 12, syllables)).upper()
            for syllables in LANGUAGES.values()
        ],
        mixed_language_text,
    ]
    predictions = collect_sorted(
        identify_languages(
            make_documents_df(spark, [*texts, None, "", "4 + 4 ٣ €"]), parsers
        )
    )
    assert [row.lang_pred for row in predictions] == [
        "aa",
        "bb",
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert all(0.9 < row.score <= 1 for row in predictions[:4]) and all(
        row.score == 0 for row in predictions[4:]
    )


def test_references_are_independent_of_duplicates_and_row_order(spark):
    rows = [("aa", text(generate_words(seed, 30))) for seed in range(60)]
    models = [
        fit_languages(make_labelled_df(spark, train_rows), 8, 400)
        for train_rows in (rows, rows[::-1] + rows[:1] * 500)
    ]
    assert (
        models[0]["aa"].reference == models[1]["aa"].reference
        and 300 < len(models[0]["aa"].reference) <= 400
    )


def test_ties_are_broken_alphabetically(spark):
    parsers = fit_languages(
        make_labelled_df(spark, [("yy", "same text"), ("xx", "same text")])
    )
    row = identify_languages(make_documents_df(spark, ["same"]), parsers).first()
    assert (row.lang_pred, row.score) == ("xx", 0.5)


def test_language_is_undetermined_without_training_data(spark):
    parsers = fit_languages(make_labelled_df(spark, []))
    assert (
        identify_languages(make_documents_df(spark, ["words"]), parsers)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, medium_dir):
    ground_truth = read_table(spark, medium_dir, "documents")
    rows = (
        document_languages(spark, medium_dir)
        .join(ground_truth, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200 and sum(
        row.lang == row.lang_pred for row in rows
    ) >= 0.98 * len(rows)
