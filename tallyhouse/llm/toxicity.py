"""Toxicity classifier built from two Kneser-Ney trigram models, trained on toxic and non-toxic ("ordinary") text.

A text's margin is its per-word log-likelihood ratio under the two models. Rare n-grams would make that ratio very
noisy, so the models share counts wherever the labels show no difference between the classes:

- A word gets its own symbol only if its document frequency differs significantly between the classes. Otherwise it
  backs off to its first four bytes, which groups inflections, and then to a single out-of-vocabulary (OOV) symbol.
  Within the OOV symbol both models use the same counts, which cancel out.
- Each model backs off from trigrams to bigrams to unigrams, and is interpolated with a model of the pooled counts.
  This bounds the contribution of any one n-gram, however rare it is in a class.

Training aggregates counts over a bounded sample in Spark. Scoring is a single pass over full texts with no shuffle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    map_column_slices,
    map_frame_slices,
    broadcast_model,
    struct_array,
)
from tallyhouse.llm.columns import text_or_empty, with_struct_fields
from tallyhouse.llm.steps import stored_steps
from tallyhouse.llm.words import HashIndex, Words

MAX_EXAMPLES = 200_000
MAX_TERMS = 50_000
MAX_TRIGRAMS = 500_000

DISCOUNT = 0.75
_POOLED_PRIOR_WEIGHT = 0.02
# G-test critical value for p = 0.0001. Larger samples test more terms, so fit_toxicity raises the threshold for them.
_MIN_G_STATISTIC = 15.1
# In a large sample even a tiny difference is significant, so a term must also be this many times likelier in one class.
_MIN_RATIO = 3
_STEM_BYTES = 4
_SHINGLE_WORDS = 5
_COUNTS_SCHEMA = "key bigint, toxic bigint, ordinary bigint"


class SymbolTable:
    """Maps discriminative words and stems to ids starting at 1. OOV words and start-of-text padding map to 0."""

    def __init__(self, terms: np.ndarray):
        self.index = HashIndex(terms)
        self.size = len(terms) + 1

    def trigrams(self, words: Words) -> np.ndarray:
        """Encode the trigram ending at each word as a three-digit integer in base ``size``."""
        symbols = np.zeros(len(words), np.int64)
        for terms in _stem_and_word_keys(words):
            for word_indices, term_indices in self.index.matches(terms):
                symbols[word_indices] = term_indices + 1
        position_in_text = np.arange(len(words)) - words.bounds[words.owners]
        return sum(
            np.where(position_in_text >= lag, np.roll(symbols, lag), 0) * self.size**lag
            for lag in range(3)
        )


class KneserNey:
    """An interpolated Kneser-Ney trigram model over ``size`` symbols, built from trigram counts.

    ``collective`` is the OOV symbol. It represents many distinct words, so each occurrence counts as a separate
    context. Counting it only once would make the distribution after an unseen context nearly uniform.
    """

    def __init__(
        self,
        trigrams: np.ndarray,
        counts: np.ndarray,
        size: int,
        collective: int | None = None,
    ):
        self.size, self.orders = size, []
        ngrams = _Tally.of(trigrams[counts > 0], counts[counts > 0])
        for order in (3, 2, 1):
            contexts = ngrams.keys // size
            self.orders.insert(
                0,
                (
                    order,
                    ngrams,
                    _Tally.of(contexts, ngrams.counts),
                    _Tally.of(contexts),
                ),
            )
            # Lower orders use continuation counts: the number of distinct symbols that precede each n-gram.
            first_symbols, suffixes = np.divmod(ngrams.keys, size ** (order - 1))
            ngrams = _Tally.of(
                suffixes, np.where(first_symbols == collective, ngrams.counts, 1)
            )

    def probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the probability of each trigram's last symbol, given the two before it."""
        probs = np.full(len(trigrams), 1 / self.size)
        for order, counts, totals, followers in self.orders:
            ngrams = trigrams % self.size**order
            total = totals.get(ngrams // self.size)
            mass = (
                np.maximum(counts.get(ngrams) - DISCOUNT, 0)
                + DISCOUNT * followers.get(ngrams // self.size) * probs
            )
            probs = np.divide(mass, total, out=probs, where=total > 0)
        return probs


class ToxicityModel(NamedTuple):
    """The model returned by ``fit_toxicity``.

    ``log_odds`` is the class prior and ``mean_words`` is the mean length of the training examples.
    """

    symbols: SymbolTable
    toxic: KneserNey
    ordinary: KneserNey
    pooled: KneserNey
    log_odds: float
    mean_words: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's margin and the probability that a text of mean length with that margin is toxic."""
        words = Words.folded(texts)
        trigrams, inverse = np.unique(self.symbols.trigrams(words), return_inverse=True)
        prior = _POOLED_PRIOR_WEIGHT * self.pooled.probabilities(trigrams)
        toxic, ordinary = (
            np.log((1 - _POOLED_PRIOR_WEIGHT) * lm.probabilities(trigrams) + prior)
            for lm in (self.toxic, self.ordinary)
        )
        margins = np.bincount(
            words.owners, (toxic - ordinary)[inverse], len(texts)
        ) / np.maximum(words.counts, 1)
        scores = np.exp(
            -np.logaddexp(0, -self.log_odds - self.mean_words * margins)
        ) * (words.counts > 0)
        return struct_array(
            score=scores, predicted=(scores >= 0.5).astype(np.int32), margin=margins
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    max_trigrams: int = MAX_TRIGRAMS,
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` hash-sampled documents whose ``toxic`` label is 0 or 1.

    The model keeps the ``max_terms`` most discriminative words and stems and the ``max_trigrams`` most frequent
    trigrams. Null ids, null labels and texts without words are ignored. An id with both labels is treated as toxic.
    Exact duplicates and most near-duplicates count once. If either class has no examples, every text scores 0.
    """
    sampled_labels = (
        labels.filter(F.isnotnull("doc_id") & F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with stored_steps(docs.sparkSession, "toxicity") as materialize:
        examples = materialize(
            labelled_docs.withColumn(
                "least_shingle", map_column_slices(_min_hashes, "bigint", F.col("text"))
            )
            .filter("least_shingle IS NOT NULL")
            .groupBy("least_shingle", "is_toxic")
            .agg(F.min("text").alias("text"))
        )
        num_toxic, num_ordinary = examples.agg(
            F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))
        ).first()
        g_statistic = _g_statistic(num_toxic, num_ordinary)
        scaled_rates = F.col("toxic") * num_ordinary, F.col("ordinary") * num_toxic
        is_significant = g_statistic >= max(
            _MIN_G_STATISTIC, 2 * math.log1p(num_toxic + num_ordinary)
        )
        is_discriminative = is_significant & (
            F.greatest(*scaled_rates) >= _MIN_RATIO * F.least(*scaled_rates)
        )
        terms = _sum_counts(
            map_frame_slices(examples, _document_frequencies, _COUNTS_SCHEMA)
        ).filter(is_discriminative)
        symbols = SymbolTable(_collect_top_counts(terms, g_statistic, max_terms)[0])
        trigrams = _sum_counts(
            map_frame_slices(
                examples, lambda batch: _trigram_counts(batch, symbols), _COUNTS_SCHEMA
            )
        )
        keys, *class_counts = _collect_top_counts(
            trigrams, F.col("toxic") + F.col("ordinary"), max_trigrams
        )
    models = [
        KneserNey(keys, counts, symbols.size, collective=0)
        for counts in (*class_counts, sum(class_counts))
    ]
    log_odds = (
        math.log(num_toxic / num_ordinary) if num_toxic and num_ordinary else -math.inf
    )
    return ToxicityModel(
        symbols,
        *models,
        log_odds,
        sum(class_counts).sum() / max(num_toxic + num_ordinary, 1),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each full text, adding ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``margin``.

    All three are 0 for null texts and texts without words. Rows are scored independently; empty input gives no rows.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    schema = "struct<score: double, predicted: int, margin: double>"
    return with_struct_fields(
        docs,
        map_column_slices(
            lambda texts: model_broadcast.value.score(texts), schema, text_or_empty()
        ),
    )


class _Tally(NamedTuple):
    """A lookup table of counts, sorted by key."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray | None = None) -> "_Tally":
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(inverse, weights))

    def get(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.counts[indices], 0)


def _stem_and_word_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    stems = ~words.hash_bytes(np.minimum(words.ends - words.starts, _STEM_BYTES))
    return stems.view(np.int64), words.hashes.view(np.int64)


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text, or null if it has no words. Near-duplicates usually get the same value."""
    words = Words.folded(texts)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, *words.shingles(_SHINGLE_WORDS))
    return pa.array(min_hashes, mask=words.counts == 0)


def _document_frequencies(examples: pa.RecordBatch) -> dict:
    words = Words.folded(examples["text"])
    terms, term_indices = np.unique(
        np.concatenate(_stem_and_word_keys(words)), return_inverse=True
    )
    pairs = np.sort(term_indices * len(examples) + np.tile(words.owners, 2))
    term_indices, text_indices = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(examples)
    )
    return _count_by_class(
        terms, term_indices, np.asarray(examples["is_toxic"])[text_indices]
    )


def _trigram_counts(examples: pa.RecordBatch, symbols: SymbolTable) -> dict:
    words = Words.folded(examples["text"])
    trigrams, trigram_indices = np.unique(symbols.trigrams(words), return_inverse=True)
    return _count_by_class(
        trigrams, trigram_indices, np.asarray(examples["is_toxic"])[words.owners]
    )


def _count_by_class(
    keys: np.ndarray, key_indices: np.ndarray, is_toxic: np.ndarray
) -> dict:
    toxic, ordinary = (
        np.bincount(key_indices[mask], minlength=len(keys))
        for mask in (is_toxic, ~is_toxic)
    )
    return {"key": keys, "toxic": toxic, "ordinary": ordinary}


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )


def _collect_top_counts(
    counts: DataFrame, rank_by: Column, limit: int
) -> list[np.ndarray]:
    return [
        column.to_numpy()
        for column in counts.orderBy(rank_by.desc(), "key")
        .limit(limit)
        .toArrow()
        .columns
    ]


def _g_statistic(num_toxic: int, num_ordinary: int) -> Column:
    """Return the G statistic for the null hypothesis that a term is equally likely in texts of both classes."""
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")

    def log_likelihood(doc_freq: Column, texts: int) -> Column:
        return sum(
            F.when(n > 0, n * F.ln(n / max(texts, 1))).otherwise(0)
            for n in (doc_freq, texts - doc_freq)
        )

    per_class_log_likelihood = log_likelihood(toxic, num_toxic) + log_likelihood(
        ordinary, num_ordinary
    )
    return 2 * (
        per_class_log_likelihood
        - log_likelihood(toxic + ordinary, num_toxic + num_ordinary)
    )
