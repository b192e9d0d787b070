"""Linear-time byte-level BPE that produces exactly the same tokens as rank-based merging.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair. The encoder
therefore takes the longest match at each position from an Aho-Corasick automaton and backtracks to shorter tokens
until adjacent pairs are compatible. Dead-end positions are never revisited, which bounds the running time.

Encoding and decoding each take a single pass with no shuffle. Only the vocabulary is broadcast.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    SLICE_BYTES,
    map_column_slices,
    broadcast_model,
    struct_array,
)
from tallyhouse.llm.columns import text_or_empty, with_struct_fields
from tallyhouse.llm.words import utf8_bytes

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization into separately encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letter and digit code points newer than the Unicode tables in tiktoken 0.14, which treats them as symbols.
_NEWER_CODE_POINTS = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168
    1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER = re.sub(r"(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS)

_PIECES = regex.compile(SPLIT_PATTERN)
_PIECES_WITH_NEWER = regex.compile(
    re.sub(r"\\p\{[LN]\}", rf"[\g<0>--[{_NEWER}]]", SPLIT_PATTERN), regex.V1
)
# Prefilter on a single wide range, which is much faster to scan for.
_ANY_NEWER = re.compile(f"[{_NEWER[0]}-{_NEWER[-1]}](?<=[{_NEWER}])")
_END_OF_WORD = regex.compile(r"\S(?=\s)")
# Per-worker cache limits: encoded pieces, left tokens in the pair compatibility cache, right tokens per left token.
_REMEMBERED_PIECES = 1 << 19
_LEADING_TOKENS = 1 << 13
_FOLLOWERS = 1 << 9


class Vocabulary:
    """Token ranks and their encoder. Bytes are stored as Latin-1 strings because the automaton requires text."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each single byte"
            )
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Defaults to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, lines))
                }
            )

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    def encode(self, text: str) -> bytes:
        """Encode text to token ids, packed as little-endian uint32."""
        encode_piece = self._piece_ids.__getitem__
        return b"".join(
            b"".join(map(encode_piece, _pretokenize(chunk)))
            for chunk in split_at_word_ends(text, SLICE_BYTES)
        )

    def count(self, text: str) -> int:
        """Count the tokens in ``text``."""
        return len(b"".join(map(self._piece_ids.__getitem__, _pretokenize(text)))) // 4

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        known_ids, tokens = self._table
        token_bytes = tokens.take(pc.index_in(ids.flatten(), known_ids))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                pc.subtract(ids.offsets, ids.offsets[0]), token_bytes
            ),
            b"",
        )

    @cached_property
    def checksum(self) -> int:
        """A hash of all tokens and their ranks."""
        return xxhash.xxh3_64_intdigest(ascii(sorted(self.ranks.items())).encode())

    @cached_property
    def _table(self) -> tuple[pa.Array, pa.Array]:
        return pa.array(self.ranks.values(), pa.int32()), pa.array(
            token.encode("latin-1") for token in self.ranks
        )

    @cached_property
    def _piece_ids(self) -> "_Memo":
        return _Memo(_PieceEncoder(self.ranks).encode, _REMEMBERED_PIECES)


class _PieceEncoder:
    """Backtracking encoder for individual matches of ``SPLIT_PATTERN``."""

    def __init__(self, ranks: Mapping[str, int]):
        self._packed_ids = {
            token: rank.to_bytes(4, "little") for token, rank in ranks.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token in ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        # Map each token to its longest proper prefix that is also a token.
        self._shorter = {
            token: next(
                (
                    token[:end]
                    for end in range(len(token) - 1, 0, -1)
                    if token[:end] in ranks
                ),
                None,
            )
            for token in ranks
        }

        def build_pair_cache(left: str) -> _Memo:
            return _Memo(
                lambda right: _byte_pair_merge(left + right, ranks)
                == ([left, right] if left else [right]),
                _FOLLOWERS,
            )

        # Pair compatibility by [left][right]: whether BPE reproduces the pair. Left is "" at the start of a piece.
        self._may_follow = _Memo(build_pair_cache, _LEADING_TOKENS)

    def encode(self, piece: str) -> bytes:
        piece = piece.encode().decode("latin-1")
        return self._packed_ids.get(piece) or b"".join(
            map(self._packed_ids.__getitem__, self._backtrack(piece))
        )

    def _backtrack(self, piece: str) -> list[str]:
        size = len(piece)
        longest_match = [None] * (size + 1)
        for end_pos, (offset, token) in self._automaton.iter(piece):
            longest_match[end_pos - offset] = token
        pair_cache = self._may_follow
        longest_prefix = self._shorter
        tokens = [""]
        is_dead_end = bytearray(size + 1)
        pos = 0
        token = longest_match[0]
        while pos < size:
            is_compatible = pair_cache[tokens[-1]]
            while token and (is_dead_end[pos + len(token)] or not is_compatible[token]):
                token = longest_prefix[token]
            if token:
                tokens.append(token)
                pos += len(token)
                token = longest_match[pos]
            else:
                is_dead_end[pos] = True
                pos -= len(tokens[-1])
                token = longest_prefix[tokens.pop()]
        return tokens[1:]


def _pretokenize(text: str) -> list[str]:
    """Split text into pieces, using the slower pattern only if it contains newer code points."""
    return (_PIECES_WITH_NEWER if _ANY_NEWER.search(text) else _PIECES).findall(text)


def _byte_pair_merge(piece: str, ranks: Mapping[str, int]) -> list[str]:
    """Apply reference BPE: merge the lowest-ranked adjacent pair, leftmost first, until no merges remain."""
    parts = list(piece)
    while merges := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        _, pos = min(merges)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


class _Memo(dict):
    """Bounded memoization cache that skips long keys.

    When full, it evicts the newest quarter of its entries, since frequent keys tend to be seen first.
    """

    _MAX_KEY_LENGTH = 128

    def __init__(self, compute: Callable, max_entries: int):
        self.compute = compute
        self.max_entries = max_entries

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(self) >= self.max_entries:
            for _ in range(self.max_entries // 4):
                self.popitem()
        if len(key) <= self._MAX_KEY_LENGTH:
            self[key] = value
        return value


def split_at_word_ends(text: str, min_chars: int) -> Iterator[str]:
    """Split text into chunks of at least ``min_chars`` (except the last) without changing its tokenization.

    Splits occur where whitespace follows non-whitespace: no piece spans such a boundary or depends on text across it.
    """
    start = 0
    while start < len(text):
        boundary = _END_OF_WORD.search(text, start + min_chars - 1)
        end = boundary.end() if boundary else len(text)
        yield text[start:end]
        start = end


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each document's full text, without special tokens, adding ``token_ids`` and ``n_tokens``.

    The ids are an array or, if ``packed``, little-endian uint32 bytes that training jobs can memory-map.
    ``with_decoded`` also adds the output of ``decode``, in the same pass and worker. Null or empty text produces no
    tokens. Rows are encoded independently, and empty input gives empty output.
    """
    vocab_bc = broadcast_model(docs.sparkSession, vocabulary)
    output_types = {
        "token_ids": "binary" if packed else "array<int>",
        "n_tokens": "bigint",
    }
    output_types |= {"decoded": "binary"} if with_decoded else {}

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoded = pa.array(
            [vocab_bc.value.encode(text) for text in texts.to_pylist()], pa.binary()
        )
        data, offsets = utf8_bytes(encoded)
        ids = pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view("<i4")
        )
        decoded = {"decoded": vocab_bc.value.decode(ids)} if with_decoded else {}
        return struct_array(
            token_ids=encoded if packed else ids,
            n_tokens=np.diff(offsets) // 4,
            **decoded,
        )

    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in output_types.items()
    )
    return with_struct_fields(
        docs, map_column_slices(encode_batch, f"struct<{fields}>", text_or_empty())
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``token_ids`` array into a binary ``decoded`` column, valid UTF-8 if the ids cover a whole text.

    A null or empty array decodes to empty bytes. An array with a null or unknown id decodes to null.
    """
    vocab_bc = broadcast_model(encoded_df.sparkSession, vocabulary)
    ids = F.coalesce(F.col("token_ids").try_cast("array<int>"), F.array())
    return encoded_df.withColumn(
        "decoded",
        map_column_slices(lambda batch: vocab_bc.value.decode(batch), "binary", ids),
    )
