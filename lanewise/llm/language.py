"""Identify the languages of a text with a mixture model, following Lui, Lau and Baldwin (2014).

Each language is a distribution over hashed byte n-grams, counted over all labelled texts. A text is modelled as a
sequence of short monolingual segments. Expectation-maximisation estimates the language proportions, and a
language is selected only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from lanewise.llm.corpus import annotate, iter_batch_rows, sanitize_text
from lanewise.plans.workspace import materialize

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
BUCKET_BITS = 17
# Caps the model, which is broadcast to every executor, at 128 MB.
MAX_LANGUAGES = 256
SEGMENT_BYTES = 32
LANGUAGE_PENALTY = 6.0

_BUCKETS = 1 << BUCKET_BITS
_CHUNK_BYTES = 512 * SEGMENT_BYTES
_LANGUAGES_HELD = 32
_SHARED_WEIGHT = 0.02
_LEAST_RATIO = 1e-6
_TOLERANCE = 1e-3
_ITERATIONS = 200
_LETTER = regex.compile(r"\p{L}")
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_SHIFTS = np.array([[32 - 8 * size] for size in NGRAM_SIZES], np.uint32)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each n-gram bucket (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield hash buckets for the lowercased words in chunks, indexed by n-gram size and end byte position."""
    data = (
        b"   "
        + b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())
        + b" "
    )
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    for start in range(0, len(windows), _CHUNK_BYTES):
        ngrams = windows[start : start + _CHUNK_BYTES] >> _SHIFTS
        yield (ngrams * np.uint32(0x9E3779B1) + _SHIFTS) * np.uint32(
            0x85EBCA6B
        ) >> np.uint32(32 - BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            lang, totals = counts.popitem()
            seen = np.flatnonzero(totals)
            yield pa.record_batch(
                [pa.repeat(lang, len(seen)), seen, totals[seen]],
                ["lang", "bucket", "count"],
            )

    for lang, text in iter_batch_rows(batches):
        if _LETTER.search(text):
            for buckets in _ngram_buckets(text):
                np.add.at(counts[lang], buckets.ravel().astype(np.intp), 1)
        if len(counts) > _LANGUAGES_HELD:
            yield from flush_counts()
    yield from flush_counts()


def fit(docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Each distribution is smoothed towards the mean across languages, so low-resource languages are not penalised
    for unseen n-grams. Duplicate rows count each time. If no rows qualify, the model has no languages.
    """
    labelled = docs.where(col("lang").isNotNull()).select("lang", sanitize_text())
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row["lang"]
        for row in counts.frame.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    probs = np.zeros((_BUCKETS, len(languages)), np.float32)
    if languages:
        lang_index = array_position(lit(languages), col("lang")) - 1
        buckets, lang_indices, totals = (
            column.to_numpy()
            for column in counts.frame.select("bucket", lang_index, "count").toArrow()
        )
        probs[buckets, lang_indices] = (
            totals / np.bincount(lang_indices, totals)[lang_indices]
        )
        background_probs = (probs.mean(axis=1, keepdims=True) + 1 / _BUCKETS) / 2
        probs = np.log((1 - _SHARED_WEIGHT) * probs + _SHARED_WEIGHT * background_probs)
    counts.discard()
    return LanguageModel(tuple(languages), probs)


def _segment_scores(text: str, model: LanguageModel) -> np.ndarray:
    """Return each segment's log-likelihood per language, relative to the segment's maximum.

    Scores are averaged over n-gram sizes so that each byte counts only once.
    """
    chunk_scores = []
    for buckets in _ngram_buckets(text):
        byte_scores = model.log_probabilities.take(buckets, axis=0).sum(axis=0)
        chunk_scores.append(
            np.add.reduceat(byte_scores, np.arange(0, len(byte_scores), SEGMENT_BYTES))
        )
    scores = np.concatenate(chunk_scores).astype(np.float64) / len(NGRAM_SIZES)
    return scores - scores.max(axis=1, keepdims=True)


def estimate_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit one mixture weight per column by expectation-maximisation and return the weights and log-likelihood."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_ITERATIONS):
        previous = weights
        weights = (
            weights * ((1 / (likelihoods @ weights)) @ likelihoods) / len(likelihoods)
        )
        if np.abs(weights - previous).max() < _TOLERANCE:
            break
    return weights, float(np.log(likelihoods @ weights).sum())


def infer_mixture(
    text: str, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> list[tuple[str, float]]:
    """Return the selected (language, weight) pairs, sorted by descending weight and then by name.

    Languages are added greedily in order of their weight in the full mixture. Each must improve the log-likelihood
    by more than ``penalty`` nats plus half the log of the segment count, as in the Bayesian information criterion.
    """
    likelihoods = np.exp(_segment_scores(text, model)) + _LEAST_RATIO
    full_weights, full_loglik = estimate_mixture_weights(likelihoods)
    primary, *candidates = np.argsort(-full_weights, kind="stable").tolist()
    selected, weights, best_loglik = (
        [primary],
        np.ones(1),
        float(np.log(likelihoods[:, primary]).sum()),
    )
    min_gain = penalty + np.log(len(likelihoods)) / 2
    for candidate in candidates:
        if full_loglik - best_loglik <= min_gain:
            break
        trial_weights, trial_loglik = estimate_mixture_weights(
            likelihoods[:, [*selected, candidate]]
        )
        if trial_loglik - best_loglik > min_gain:
            selected, weights, best_loglik = (
                [*selected, candidate],
                trial_weights,
                trial_loglik,
            )
    mixture = [
        (model.languages[index], min(1.0, weight))
        for index, weight in zip(selected, weights.tolist())
    ]
    return sorted(mixture, key=lambda item: (-item[1], item[0]))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Add each full text's language ``mixture``, primary language (``lang_pred``) and its weight (``score``).

    Only ``text`` is read. If it is null or has no letters, or the model has no languages, the result is ``und``
    with score 0 and an empty mixture. Long texts are scored in chunks, duplicate rows get identical results, and
    empty input yields empty output. Existing columns with the output names are replaced; all others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_probabilities)
    )

    def predict(text: str) -> tuple:
        local_model = LanguageModel(*broadcast_model.value)
        if not local_model.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, []
        mixture = infer_mixture(text, local_model, penalty)
        return *mixture[0], mixture

    return annotate(docs, predict, _PREDICTION_SCHEMA, sanitize_text())
