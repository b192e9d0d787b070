import hashlib
import struct
import sys
import unicodedata

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe
from tallyhouse.llm.queries import encoded_documents, read_table
from tests.llm.corpus import make_documents_df, collect_sorted, generate_words, text

TRICKY_TEXTS = st.text("aehlst' \n\t\x1c\x85\xa00.é中🙂", max_size=60)
ANY_TEXTS = st.text(st.characters(exclude_categories=["Cs"]))


def encode_to_ids(vocabulary, sample):
    return [
        token_id for (token_id,) in struct.iter_unpack("<I", vocabulary.encode(sample))
    ]


@settings(deadline=None, max_examples=300)
@given(TRICKY_TEXTS | ANY_TEXTS)
def test_token_ids_match_tiktoken(vocabulary, tiktoken_ids, sample):
    assert encode_to_ids(vocabulary, sample) == tiktoken_ids(sample)


def test_recent_unicode_letters_and_digits_match_tiktoken(vocabulary, tiktoken_ids):
    unassigned = "".join(
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) == "Cn"
    )
    samples = [f"a {char}'s" for char in regex.findall(r"[\p{L}\p{N}]", unassigned)]
    assert [
        sample
        for sample in samples
        if encode_to_ids(vocabulary, sample) != tiktoken_ids(sample)
    ] == []


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab"), min_size=5),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, samples):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *map(str.encode, tokens)]
        )
    }
    reference = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert [encode_to_ids(bpe.Vocabulary(ranks), sample) for sample in samples] == list(
        map(reference.encode_ordinary, samples)
    )


@settings(deadline=None)
@given(TRICKY_TEXTS, st.integers(1, 9))
def test_chunked_encoding_matches_full_encoding(tiktoken_ids, sample, min_chunk_size):
    assert sum(
        map(tiktoken_ids, bpe.split_at_word_ends(sample, min_chunk_size)), []
    ) == tiktoken_ids(sample)


def test_round_trips_edge_case_texts(spark, vocabulary, tiktoken_ids):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "\0\r\n",
        "ab" * 20_000,
        "-" * 5000,
        text(generate_words(1, 200_000)),
        "x",
        "x",
    ]
    rows = collect_sorted(
        bpe.decode(bpe.encode(make_documents_df(spark, texts), vocabulary), vocabulary)
    )
    for row, sample in zip(rows, texts, strict=True):
        assert row.token_ids == tiktoken_ids(sample or "") and row.n_tokens == len(
            row.token_ids
        )
        assert row.decoded == (sample or "").encode()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [64, 10**6], [None], [-1], [64, 65]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<long>"
    ).coalesce(1)
    assert [row.decoded for row in collect_sorted(bpe.decode(df, vocabulary))] == [
        b"",
        None,
        None,
        None,
        b"ab",
    ]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="single byte"):
        bpe.Vocabulary({b"a": 0})


def test_corpus_digests_match_reference(spark, small_dir, tiktoken_ids):
    def build_expected_row(doc):
        ids = tiktoken_ids(doc.text)
        contents = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        return (
            doc.doc_id,
            len(ids),
            *[hashlib.sha256(content).hexdigest() for content in contents],
        )

    docs = collect_sorted(read_table(spark, small_dir, "documents"))
    assert collect_sorted(encoded_documents(spark, small_dir)) == list(
        map(build_expected_row, docs)
    )
