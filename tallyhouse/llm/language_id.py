"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a suffix automaton built from a reference text. A document is parsed greedily into the longest
phrases that occur in that reference. A phrase costs a pointer into the reference plus one byte, and the language
that needs the fewest bits per byte is predicted. Case, ASCII digits and ASCII punctuation are ignored.

Fitting reads a bounded sample. Prediction is a single pass over the full texts, with no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_column_slices, broadcast_model, struct_array
from tallyhouse.llm.columns import text_or_empty, with_struct_fields
from tallyhouse.llm.words import concat_ranges, utf8_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Budget across all references. Each byte needs at most two automaton states of at most a kilobyte each.
_TOTAL_REFERENCE_BYTES = 1 << 18
# Parsing is vectorized over fixed-size chunks (lanes), so a very long text is no slower than many short ones.
_LANE_BYTES = 256
_SPACE, _PADDING = 0x20, 0xFF
_LETTER_OR_SPACE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


class CrossParser:
    """Parses texts against one language's reference text and counts the resulting phrases."""

    def __init__(self, reference: bytes):
        self.reference = reference
        self.bits_per_phrase = math.log2(len(reference) + 1) + 8
        alphabet = sorted(set(reference))
        self.unknown = len(alphabet)
        self.width = len(alphabet) + 2
        self.symbols = np.full(256, self.unknown, np.int32)
        self.symbols[alphabet] = np.arange(len(alphabet))
        self.symbols[_PADDING] = self.unknown + 1

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each lane (a column of bytes)."""
        states = np.zeros(lanes.shape[1], np.int32)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for row in lanes:
            states = self._moves.take(states + self.symbols.take(row))
            phrase_counts += states < (self.unknown + 1) * self.width
        return phrase_counts

    @cached_property
    def _moves(self) -> np.ndarray:
        """The automaton's flattened transition table, in which a mismatch starts the next phrase.

        The first rows are the phrase-start states: one for an unknown byte, which is also each lane's initial
        state, and one per known byte. The suffix automaton's states follow. Padding transitions to its root.
        """
        edges = _build_suffix_automaton(self.symbols[list(self.reference)].tolist())
        root = self.unknown + 1
        transitions = np.tile(
            np.array([*range(1, root), 0, root], np.int32), (root + len(edges), 1)
        )
        for state, targets in enumerate(edges, root):
            for symbol, target in targets.items():
                transitions[state, symbol] = root + target
        transitions[1:root] = transitions[transitions[root, : self.unknown]]
        transitions *= self.width
        return transitions.ravel()


def fit_languages(
    labelled_docs: DataFrame,
    texts_per_language: int = 256,
    reference_bytes: int = 1 << 15,
) -> dict[str, CrossParser]:
    """Fit a parser for each ``lang`` on equal-length excerpts from up to ``texts_per_language`` of its texts.

    Distinct texts are sampled by hash, so duplicates and row order don't affect the result. Rows with a null
    ``lang`` or no letters are ignored; if no rows remain, the result is empty. Each reference is capped at
    ``reference_bytes``, or less when many languages share the budget. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    examples = (
        labelled_docs.select(
            F.col("lang").cast("string"), text_or_empty().alias("text")
        )
        .filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.xxhash64("text"))
    )
    lang_counts = (
        examples.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return {}
    byte_budget = min(reference_bytes, _TOTAL_REFERENCE_BYTES // len(lang_counts))

    # Downsample to a few times the sample size first, so that a window partition never holds all of a large language.
    strides = [max(1, count // (2 * texts_per_language)) for _, count in lang_counts]
    stride = F.map_from_arrays(
        F.lit([lang for lang, _ in lang_counts]), F.lit(strides)
    )[F.col("lang")]
    lang_window = Window.partitionBy("lang")
    excerpt_length = F.ceil(byte_budget / F.count("*").over(lang_window)).cast("int")
    excerpt_start = F.greatest(
        ((F.length("text") - excerpt_length) / 2).cast("int"), F.lit(1)
    )
    excerpts = (
        examples.filter(F.pmod("draw", stride) == 0)
        .distinct()
        .withColumn("place", F.row_number().over(lang_window.orderBy("draw")))
        .filter(F.col("place") <= texts_per_language)
        .select("lang", "place", F.substr("text", excerpt_start, excerpt_length))
    )
    references = defaultdict(list)
    for lang, _, excerpt in sorted(excerpts.collect()):
        references[lang].append(excerpt)
    return {
        lang: CrossParser(
            _normalize_texts(pa.array([" ".join(parts)]))[0][:byte_budget].tobytes()
        )
        for lang, parts in references.items()
    }


def identify_languages(
    docs: DataFrame, parsers: Mapping[str, CrossParser]
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1, and its encoding cost in ``bits_per_byte``.

    The score is the predicted language's normalized likelihood, where each extra phrase halves a language's likelihood.
    Ties are broken by language name. Texts that are null or have no letters get ``und``, score 0 and null bits, as do
    all texts if ``parsers`` is empty. Rows are classified independently; empty input gives empty output.
    """
    model = broadcast_model(docs.sparkSession, dict(sorted(parsers.items())))
    text = F.when(text_or_empty().rlike(r"\p{L}"), text_or_empty()).otherwise("")
    schema = "struct<lang_pred: string, score: double, bits_per_byte: double>"
    return with_struct_fields(
        docs,
        map_column_slices(
            lambda texts: _identify_batch(texts, model.value), schema, text
        ),
    )


def _identify_batch(texts: pa.Array, parsers: Mapping[str, CrossParser]) -> pa.Array:
    data, lengths = _normalize_texts(texts)
    is_scorable = (lengths > 0) & bool(parsers)
    lang_idx = np.full(len(texts), len(parsers))
    scores = np.zeros(len(texts))
    bits_per_byte = np.zeros(len(texts))
    if is_scorable.any():
        lengths = lengths[is_scorable]
        lanes, lane_offsets = _pack_lanes(data, lengths)
        costs = np.array([parser.bits_per_phrase for parser in parsers.values()])
        bits = costs[:, None] * [
            np.add.reduceat(parser.phrases(lanes), lane_offsets)
            for parser in parsers.values()
        ]
        lang_idx[is_scorable] = bits.argmin(axis=0)
        scores[is_scorable] = 1 / np.exp2((bits.min(axis=0) - bits) / costs.mean()).sum(
            axis=0
        )
        bits_per_byte[is_scorable] = bits.min(axis=0) / lengths
    predictions = pa.array([*parsers, UNDETERMINED]).take(lang_idx)
    return struct_array(
        lang_pred=predictions,
        score=scores,
        bits_per_byte=pa.array(bits_per_byte, mask=~is_scorable),
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse the separators after each word to one space, and return the bytes and lengths."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    data = _LETTER_OR_SPACE[data]
    is_space = data == _SPACE
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    is_dropped = is_space & follows_boundary[:-1]
    return data[~is_dropped], np.diff(
        offsets - np.searchsorted(np.flatnonzero(is_dropped), offsets)
    )


def _pack_lanes(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts packed into matrix columns (lanes) and each text's first lane. Phrases never span lanes."""
    lane_counts = -(-lengths // _LANE_BYTES)
    lane_offsets = np.cumsum(lane_counts) - lane_counts
    lanes = np.full(lane_counts.sum() * _LANE_BYTES, _PADDING, np.uint8)
    lanes[concat_ranges(lane_offsets * _LANE_BYTES, lengths)] = data
    return np.ascontiguousarray(lanes.reshape(-1, _LANE_BYTES).T), lane_offsets


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build the suffix automaton that matches the substrings of ``symbols`` and return each state's outgoing edges."""
    edges = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0

    def add_state(out_edges: dict[int, int], suffix_link: int, depth: int) -> int:
        edges.append(out_edges)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if depths[target] == depths[state] + 1:
            suffix_links[last] = target
            continue
        suffix_links[last] = suffix_links[target] = clone = add_state(
            dict(edges[target]), suffix_links[target], depths[state] + 1
        )
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = suffix_links[state]
    return edges
