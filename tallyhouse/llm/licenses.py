"""Detect license texts and notices in documents.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003): in each window of three consecutive
word trigrams, the one with the minimum hash is added to an inverted index. Any five consecutive words shared with a
template therefore guarantee a hit. Hits on nearby diagonals form a candidate, which is verified against its template
with a banded alignment. Case and punctuation are ignored.

The scan runs in a single pass with no shuffle. Only the template index is broadcast.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    list_array,
    map_column_slices,
    broadcast_model,
    struct_array,
)
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.license_templates import TEMPLATES
from tallyhouse.llm.words import HashIndex, Words

MIN_COVERAGE = 0.85

_GRAM_WORDS = 3
_WINNOW_WINDOW = 3
_MIN_FINGERPRINT_FRACTION = 0.2
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MATCHES_TYPE = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)


class Alignment(NamedTuple):
    """A local alignment: its score, the number of template words matched, and its word range in the text."""

    score: int
    matched: int
    first: int
    stop: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each full text and add ``license_matches`` (in text order) and ``licenses`` (sorted and distinct).

    ``templates`` holds (license, template text) pairs, each with at least three words. A match contains the
    ``license``, the fraction of template words matched (``coverage``), and ``start`` and ``end`` as zero-based code
    point offsets. When matches overlap, the highest-scoring alignment is kept; ties are broken by higher coverage,
    then by template order.

    Null or empty texts have no matches. Rows are scanned independently, and empty input yields empty output.
    """
    index = broadcast_model(docs.sparkSession, TemplateIndex(templates, min_coverage))
    matches = map_column_slices(
        lambda texts: index.value.scan(texts), _MATCHES_TYPE, text_or_empty()
    )
    licenses = F.sort_array(F.array_distinct("license_matches.license"))
    return docs.withColumn("license_matches", matches).withColumn("licenses", licenses)


class TemplateIndex:
    """Template word hashes, with an inverted index from each fingerprint to its template and offset."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        words = Words.folded(
            pa.array([template_text for _, template_text in templates], pa.string())
        )
        if not templates or words.counts.min() < _GRAM_WORDS:
            raise ValueError(
                f"There must be templates, and each must have {_GRAM_WORDS} words or more"
            )
        self.licenses = pa.array([name for name, _ in templates])
        self.wordings = [
            hashes.tolist() for hashes in np.split(words.hashes, words.bounds[1:-1])
        ]
        self.min_coverage = min_coverage

        starts = words.runs(_GRAM_WORDS)
        starts_by_template = np.split(
            starts, np.searchsorted(starts, words.bounds[1:-1])
        )
        selected = np.concatenate(
            [
                group[winnow(words.hash_runs(group, _GRAM_WORDS))]
                for group in starts_by_template
            ]
        )
        self.index = HashIndex(words.hash_runs(selected, _GRAM_WORDS))
        self.templates = words.owners[selected]
        self.offsets = selected - words.bounds[self.templates]
        self.min_hits = (
            np.bincount(self.templates) * _MIN_FINGERPRINT_FRACTION * min_coverage
        ).tolist()

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the non-overlapping license matches for each text."""
        words = Words.folded(texts)
        is_covered = np.zeros(len(words), bool)
        accepted = []
        for *_, template_id, alignment in sorted(self._alignments(words)):
            if not is_covered[alignment.first : alignment.stop].any():
                is_covered[alignment.first : alignment.stop] = True
                accepted.append(
                    (
                        alignment.first,
                        alignment.stop,
                        template_id,
                        alignment.matched,
                        len(self.wordings[template_id]),
                    )
                )
        starts, stops, template_ids, matched, lengths = (
            np.array(sorted(accepted), np.int64).reshape(-1, 5).T
        )
        start, end = words.character_spans(starts, stops)
        matches = struct_array(
            license=self.licenses.take(template_ids),
            coverage=matched / lengths,
            start=start,
            end=end,
        )
        return list_array(words.owners[starts], matches, len(texts))

    def _alignments(self, words: Words) -> Iterator[tuple[int, float, int, Alignment]]:
        """Yield alignments that meet the coverage threshold, as tuples that sort best first."""
        cache = {}
        for text_id, template_id, diagonal, band in self._candidates(words):
            template = self.wordings[template_id]
            start = max(diagonal - band, int(words.bounds[text_id]))
            region = words.hashes[
                start : min(
                    diagonal + len(template) + 2 * band, words.bounds[text_id + 1]
                )
            ]
            key = template_id, diagonal - start, region.tobytes()
            if key not in cache:
                cache[key] = align(
                    template,
                    region.tolist(),
                    diagonal - start - band,
                    diagonal - start + 2 * band,
                )
            alignment = cache[key]
            if (
                alignment.matched
                and (coverage := alignment.matched / len(template)) >= self.min_coverage
            ):
                shifted = alignment._replace(
                    first=start + alignment.first, stop=start + alignment.stop
                )
                yield -alignment.score, -coverage, template_id, shifted

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, template index, lowest diagonal, width) for each band with enough fingerprint hits."""
        starts = words.runs(_GRAM_WORDS)
        diagonals = defaultdict(list)
        for positions, entries in self.index.matches(
            words.hash_runs(starts, _GRAM_WORDS)
        ):
            hits = (
                words.owners[starts[positions]],
                self.templates[entries],
                starts[positions] - self.offsets[entries],
            )
            for text_id, template_id, diagonal in np.transpose(hits).tolist():
                diagonals[text_id, template_id].append(diagonal)
        for (text_id, template_id), pair_diagonals in diagonals.items():
            band, band_start, hits = (
                max(1, len(self.wordings[template_id]) // 6),
                None,
                defaultdict(int),
            )
            for diagonal in sorted(pair_diagonals):
                band_start = (
                    diagonal
                    if band_start is None or diagonal > band_start + band
                    else band_start
                )
                hits[band_start] += 1
            yield from (
                (text_id, template_id, low, band)
                for low, count in hits.items()
                if count >= self.min_hits[template_id]
            )


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash. Input shorter than a window counts as one window."""
    windows = sliding_window_view(hashes, min(_WINNOW_WINDOW, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(
    template: Sequence[int], text: Sequence[int], min_diagonal: int, max_diagonal: int
) -> Alignment:
    """Return the best Smith-Waterman local alignment within a band of diagonals (text minus template position)."""
    best, previous_row = Alignment(0, 0, 0, 0), {}
    for row, word in enumerate(template):
        current_row = {}
        for column in range(
            max(row + min_diagonal, 0), min(row + max_diagonal + 1, len(text))
        ):
            score, matched, start = previous_row.get(column - 1, (0, 0, column))
            cell = (
                (score + _MATCH, matched + 1, start)
                if word == text[column]
                else (score + _MISMATCH, matched, start)
            )
            for score, matched, start in filter(
                None, (previous_row.get(column), current_row.get(column - 1))
            ):
                cell = max(cell, (score + _GAP, matched, start))
            if cell[0] > 0:
                current_row[column] = cell
                if cell[:2] > best[:2]:
                    best = Alignment(*cell, column + 1)
        previous_row = current_row
    return best
