import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.license_templates import TEMPLATES
from tallyhouse.llm.licenses import align, scan_licenses, winnow
from tallyhouse.llm.queries import document_licenses, read_table
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    generate_words,
    replace_words,
    text,
)

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_wide_band_matches_full_local_alignment(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for row, template_word in enumerate(template):
        for column, word in enumerate(words):
            diagonal = scores[row, column] + (2 if word == template_word else -1)
            scores[row + 1, column + 1] = max(
                0, diagonal, scores[row, column + 1] - 1, scores[row + 1, column] - 1
            )
    assert align(template, words, -12, 12).score == scores.max()


@settings(deadline=None)
@given(st.lists(st.integers(0, 99), min_size=1))
def test_winnowing_selects_a_hash_in_every_window(hashes):
    assert np.diff([-1, *winnow(np.array(hashes)), len(hashes)]).max() <= 3


def test_every_template_matches_its_own_license(spark):
    texts = [
        f"É {text(generate_words(1, 9))}\n{license_text.upper()}\n{text(generate_words(2, 9))}"
        for _, license_text in TEMPLATES
    ]
    for row, (name, license_text) in zip(
        collect_sorted(scan_licenses(make_documents_df(spark, texts))),
        TEMPLATES,
        strict=True,
    ):
        (match,) = row.license_matches
        assert (match.license, match.coverage) == (name, 1)
        assert row.text[match.start : match.end] == license_text.upper().rstrip(".")


def test_coverage_is_fraction_of_template_words_matched(spark):
    template = generate_words(3, 100)
    edited = (
        replace_words(template[:30], {10, 20})
        + template[34:70]
        + ["some", "more", "words"]
        + template[70:]
    )
    texts = [
        text(generate_words(4, 300_000), edited),
        text(template[:70]),
        text(template[:50]),
        text(template[50:]),
    ]
    rows = collect_sorted(
        scan_licenses(
            make_documents_df(spark, texts).coalesce(1), [("Made-Up", text(template))]
        )
    )
    assert [[match.coverage for match in row.license_matches] for row in rows] == [
        [0.94],
        [],
        [],
        [],
    ]


def test_handles_adjacent_notices_and_edge_case_texts(spark):
    texts = [
        "All rights reserved. " * 3 + "CC BY-NC-SA 4.0",
        "GNU General Public License, version 1",
        None,
        "",
        "mit",
    ]
    first, *unmatched = collect_sorted(scan_licenses(make_documents_df(spark, texts)))
    assert [match.start for match in first.license_matches] == [0, 21, 42, 63]
    assert first.licenses == ["CC-BY-NC-SA-4.0", "LicenseRef-All-Rights-Reserved"]
    assert all(row.licenses == row.license_matches == [] for row in unmatched)


def test_ties_are_broken_by_template_order(spark):
    templates = [("B", "free for all"), ("A", "free for all")]
    assert scan_licenses(
        make_documents_df(spark, ["free for all"]), templates
    ).first().licenses == ["B"]


def test_rejects_templates_shorter_than_three_words(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(make_documents_df(spark, []), [("MIT", "MIT License")])


def test_detects_license_notices_in_corpus(spark, medium_dir):
    notices = {
        "MIT": "under the MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "BY-NC 4.0",
    }
    rows = (
        document_licenses(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    for name, notice in notices.items():
        expected_ids = {
            row.doc_id for row in rows if notice.lower() in row.text.lower()
        }
        assert expected_ids and expected_ids == {
            row.doc_id for row in rows if name in row.licenses
        }
