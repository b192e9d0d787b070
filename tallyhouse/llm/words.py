"""Vectorized word tokenization of text batches with NumPy, and 64-bit hashing of word n-grams."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import slice_by_size

# Word separators, for use in a regex character class: space and the ASCII controls from tab to carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_VECTOR_HASHED_BYTES = 32

_IS_NOT_WHITESPACE = np.array(
    [byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)]
)
_IS_ALPHANUMERIC = np.array(
    [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
)


class Words:
    """Tokenized texts, with words indexed across the batch. Text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        in_word: np.ndarray,
        split_offsets: np.ndarray,
    ):
        prev_in_word = np.append(False, in_word)
        next_in_word = np.append(in_word, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[split_offsets] = True
        self.data, self.offsets = data, offsets
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Split texts on ``WHITESPACE_CHARS`` without normalizing them."""
        data, offsets = utf8_bytes(texts)
        return cls(data, offsets, _IS_NOT_WHITESPACE[data], offsets)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase words without punctuation.

        Kana and CJK ideographs are written without spaces, so each character counts as one word.
        """
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        in_word = _IS_ALPHANUMERIC[data]
        lead_offsets = np.flatnonzero(data >= 0xC2)
        byte1 = data[lead_offsets]
        byte2 = data[lead_offsets + 1]
        latin_punct = lead_offsets[byte1 == 0xC2]
        three_byte_punct = lead_offsets[
            (byte1 == 0xE2) & (byte2 <= 0x81) | (byte1 == 0xE3) & (byte2 == 0x80)
        ]
        in_word[latin_punct[:, None] + np.arange(2)] = in_word[
            three_byte_punct[:, None] + np.arange(3)
        ] = False
        cjk_offsets = lead_offsets[(byte1 >= 0xE3) & (byte1 <= 0xE9)]
        return cls(
            data,
            offsets,
            in_word,
            np.concatenate([offsets, cjk_offsets, cjk_offsets + 3]),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.hash_bytes(self.ends - self.starts)

    def hash_bytes(self, lengths: np.ndarray) -> np.ndarray:
        """Hash the first ``lengths[i]`` bytes of each word ``i``."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = lengths.astype(np.uint64) * MULTIPLIER
        pending = np.arange(len(self))
        for offset in range(0, _VECTOR_HASHED_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                uint64_windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for word_index, start in zip(pending, self.starts[pending]):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                padded[start : start + lengths[word_index]]
            )
        return hashes

    def runs(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def hash_runs(
        self, span_starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Hash each span of words to a signed 64-bit integer, matching Spark's long type."""
        prefix_sums, shifts = self._polynomial
        return mix64(
            (prefix_sums[span_starts + lengths] - prefix_sums[span_starts])
            * shifts[span_starts]
        ).view(np.int64)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every ``length``-word shingle. A shorter text with words is one shingle."""
        span_starts = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - length + 1, self.counts > 0)
        )
        text_indices = self.owners[span_starts]
        return text_indices, self.hash_runs(
            span_starts, np.minimum(self.counts, length)[text_indices]
        )

    def merge_runs(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent word spans within each text, returning their starts and exclusive ends."""
        size = len(self) + 1
        covered = (
            np.cumsum(
                np.bincount(span_starts, minlength=size)
                - np.bincount(span_ends, minlength=size)
            )
            > 0
        )
        prev_covered = np.append(False, covered[:-1])
        is_boundary = prev_covered != covered
        is_boundary[self.bounds] = True
        return np.flatnonzero(is_boundary & covered), np.flatnonzero(
            is_boundary & prev_covered
        )

    def character_spans(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to zero-based start and end offsets within their texts, in code points."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            offset - np.searchsorted(continuations, offset)
            for offset in (
                self.offsets[self.owners[span_starts]],
                self.starts[span_starts],
                self.ends[span_ends - 1],
            )
        )
        return start - text_start, end - text_start

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial rolling hash prefix sums, and the inverse powers that make a span's hash position-independent."""
        powers, inverses = (
            np.cumprod(np.full(len(self), base))
            for base in (MULTIPLIER, _MULTIPLIER_INVERSE)
        )
        return np.append(np.uint64(0), np.cumsum(self.hashes * powers)), inverses


class HashIndex:
    """An inverted index from each hash to its positions in the source array, which may contain duplicates."""

    _MATCHES_AT_ONCE = 1 << 16

    def __init__(self, hashes: np.ndarray):
        self.positions = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.positions]
        # Nearly all lookups miss, so a sparse bitmap filters most of them out before the binary search.
        self.slots = np.zeros(1 << len(hashes).bit_length() + 4, bool)
        self.slots[hashes & (len(self.slots) - 1)] = True

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches, as parallel arrays of positions in ``hashes`` and in the source array."""
        candidates = np.flatnonzero(self.slots[hashes & (len(self.slots) - 1)])
        starts = np.searchsorted(self.hashes, hashes[candidates])
        counts = np.searchsorted(self.hashes, hashes[candidates], "right") - starts
        for batch in slice_by_size(counts, self._MATCHES_AT_ONCE):
            yield np.repeat(candidates[batch], counts[batch]), self.positions[
                concat_ranges(starts[batch], counts[batch])
            ]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the ``len(texts) + 1`` boundary offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
