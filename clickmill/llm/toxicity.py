"""Score toxicity severity with cumulative-link ordinal regression on sparse text features (McCullagh, 1980).

Each text gets one score, and the probability that its grade exceeds the j-th is ``sigmoid(score - threshold[j])``.
The text is split into sliding windows with 50% overlap. Each is scored as a weighted sum of its features: hashed words
and word prefixes, valued by log density. The text's odds are the mean of its windows' odds, so length alone neither
raises a clean text's score nor dilutes a toxic passage by more than the logarithm of the window count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    octet_length,
    sqrt,
    struct,
    try_divide,
    when,
)

from clickmill.arrays import lengths_to_offsets, run_start_mask
from clickmill.functions import draws
from clickmill.learning.kernels import Adam
from clickmill.llm.batches import (
    list_array,
    run_positions,
    slice_by_bytes,
    sum_by_key,
    value_counts,
)
from clickmill.llm.corpus import text_or_empty
from clickmill.llm.words import ALPHANUMERIC_BYTES, WordSpans, find_words
from clickmill.sources import storage

# Length of the prefix used as a stem, so that inflected forms of a word share a feature.
_STEM_BYTES = 5

# A feature's density is its count per ``_DENSITY_WORDS`` words. Window lengths are smoothed by ``_ADDED_WORDS`` so that
# a single word does not dominate a short text.
_DENSITY_WORDS, _ADDED_WORDS = 300, 100

_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SeverityTrainingConfig:
    """Hyperparameters for training the severity model.

    Training uses a random sample of at most ``max_labelled`` labelled documents, downsampled further if their total
    text size exceeds ``max_labelled_bytes``. A window has up to ``window_words`` words. A feature is a candidate if the
    lowest grade is rarer among its documents than overall by a fraction of at least ``min_lift``. The ``max_features``
    most significant candidates get a weight. ``penalty`` is the L1 (lasso) coefficient, in units of log likelihood.
    """

    max_labelled: int = 40_000
    max_labelled_bytes: int = 1 << 30
    window_words: int = 200
    max_features: int = 4096
    min_lift: float = 0.15
    penalty: float = 0.1
    steps: int = 600
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: ascending ``grades``, a threshold between each adjacent pair, and hashed feature weights."""

    grades: list[float]
    thresholds: list[float]
    features: list[int]
    weights: list[float]
    window_words: int

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_document(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeverityModel":
        return cls(**storage.read_required_json_document(spark, path))


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    settings: SeverityTrainingConfig = SeverityTrainingConfig(),
) -> SeverityModel:
    """Fit a model on the ``(doc_id, text)`` rows labelled by ``(doc_id, grade)``; a higher grade is more severe.

    Null ids and null grades are dropped, and a document with several labels takes the highest. Null texts are treated
    as empty, and documents are deduplicated by id. With one distinct grade the model always predicts it; with none, 0.
    """
    with storage.scratch_scope():
        grades = grades.select("doc_id", col("grade").cast("double")).dropna()
        grades = grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
        grades = grades.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_grades = grades.orderBy(
            draws.uniform(settings.seed, "doc_id"), "doc_id"
        ).limit(settings.max_labelled)
        sample = docs.select("doc_id", text_or_empty()).join(
            broadcast(sampled_grades), "doc_id"
        )
        sample = storage.materialize(
            sample.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
        )
        text_bytes = sample.agg(F.sum(octet_length("text"))).first()[0] or 1
        random_value = draws.uniform(settings.seed, lit("bytes"), "doc_id")
        sample = sample.where(random_value < settings.max_labelled_bytes / text_bytes)

        grade_counts = dict(sorted(sample.groupBy("grade").count().collect()))
        if len(grade_counts) < 2:
            return SeverityModel(
                list(grade_counts) or [0.0], [], [], [], settings.window_words
            )
        features = _select_features(sample, grade_counts, settings)
        examples = _encode_examples(sample, features, settings.window_words).toArrow()

    examples = examples.sort_by(
        [("doc_id", "ascending"), ("window", "ascending")]
    ).combine_chunks()
    indices, values = (examples[name].chunk(0) for name in ("places", "values"))
    doc_starts = np.flatnonzero(run_start_mask(examples["doc_id"].to_numpy()))
    coo_arrays = (
        column.to_numpy()
        for column in (
            indices.value_parent_indices(),
            indices.flatten(),
            values.flatten(),
        )
    )
    windows = _WindowFeatures(np.append(doc_starts, len(examples)), *coo_arrays)
    labels = np.searchsorted(
        list(grade_counts), examples["grade"].to_numpy()[doc_starts]
    )
    weights, thresholds = _maximize_likelihood(windows, labels, len(features), settings)
    features = features[weights > 0].tolist()
    weights = weights[weights > 0].tolist()
    return SeverityModel(
        list(grade_counts),
        thresholds.tolist(),
        features,
        weights,
        settings.window_words,
    )


def score_toxicity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add ``severity``, the expected grade of ``text``, and ``toxic``, whether it is at least ``cutoff``.

    Existing columns with these names are replaced. A null text is scored as empty, which has the lowest possible
    severity. Rows are scored independently, so ids and duplicates do not matter. Empty input gives empty output.
    """
    grades = np.array(model.grades)
    thresholds = np.array(model.thresholds)
    weights = np.array(model.weights)
    features = np.array(model.features, np.int64)
    window_words = model.window_words

    @arrow_udf("double")
    def expected_grade(texts: pa.Array) -> pa.Array:
        vocabulary = pd.Index(features)
        scores = [np.empty(0)]
        for batch in slice_by_bytes([pa.record_batch({"text": texts})], "text"):
            scores.append(
                _extract_window_features(
                    batch["text"], vocabulary, window_words
                ).pooled(weights)[0]
            )
        return pa.array(
            grades[0]
            + _sigmoid(np.concatenate(scores)[:, None] - thresholds) @ np.diff(grades)
        )

    # Mark the UDF nondeterministic so that a downstream filter does not make Spark evaluate it twice.
    scored = docs.withColumn(
        "severity", expected_grade.asNondeterministic()(text_or_empty())
    )
    return scored.withColumn("toxic", col("severity") >= cutoff)


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Drop the rows that ``score_toxicity`` flags as toxic and return the rest unchanged."""
    scored = score_toxicity(
        docs.select("text", struct("*").alias("row")), model, cutoff
    )
    return scored.where(~col("toxic")).select("row.*")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class _WindowFeatures(NamedTuple):
    """Each text's window offsets, plus a sparse matrix in COO format: window, feature index and value."""

    offsets: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray

    def pooled(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-mean-exp pooled score, and each window's share of its text's odds."""
        starts = self.offsets[:-1]
        window_counts = np.diff(self.offsets)
        scores = np.bincount(
            self.rows, weights[self.places] * self.values, self.offsets[-1]
        ).astype(float)
        log_sums = np.logaddexp.reduceat(scores, starts)
        return log_sums - np.log(window_counts), np.exp(
            scores - np.repeat(log_sums, window_counts)
        )


def _features(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every feature occurrence (whole words and stems)."""
    word_indices = np.arange(len(words.starts))
    has_suffix = words.lengths > _STEM_BYTES
    stem_hashes = ~words.hashes(_STEM_BYTES)[has_suffix]
    return np.append(word_indices, word_indices[has_suffix]), np.append(
        words.hashes(), stem_hashes
    ).view(np.int64)


def _extract_window_features(
    texts: pa.Array, vocabulary: pd.Index, window_words: int
) -> _WindowFeatures:
    """Compute features per window. Each text is split evenly into two or more strides; adjacent pairs form windows."""
    words = find_words(texts, ALPHANUMERIC_BYTES)
    word_counts = np.diff(words.offsets)
    n_strides = np.maximum(-(-2 * word_counts // window_words), 2)
    offsets = lengths_to_offsets(n_strides - 1)

    word_indices, hashes = _features(words)
    feature_ids = vocabulary.get_indexer(hashes)
    word_indices = word_indices[feature_ids >= 0]
    feature_ids = feature_ids[feature_ids >= 0]
    text_idx = np.searchsorted(words.offsets, word_indices, "right") - 1
    window = (
        offsets[text_idx]
        + (word_indices - words.offsets[text_idx])
        * n_strides[text_idx]
        // word_counts[text_idx]
    )
    first_half_keys = (window << 32 | feature_ids)[window < offsets[text_idx + 1]]
    second_half_keys = (window - 1 << 32 | feature_ids)[window > offsets[text_idx]]

    keys, counts = value_counts(np.append(first_half_keys, second_half_keys))
    lengths = np.repeat(2 * word_counts / n_strides + _ADDED_WORDS, n_strides - 1)[
        keys >> 32
    ]
    return _WindowFeatures(
        offsets,
        keys >> 32,
        keys & 0xFFFFFFFF,
        np.log2(1 + counts * _DENSITY_WORDS / lengths),
    )


def _select_features(
    sample: DataFrame, grade_counts: dict[float, int], settings: SeverityTrainingConfig
) -> np.ndarray:
    """Select the features, among those in two or more documents, most associated with a grade above the lowest."""
    min_grade = min(grade_counts)
    n_docs = sum(grade_counts.values())

    def emit_doc_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in slice_by_bytes(batches, "text"):
            word_indices, hashes = _features(
                words := find_words(batch["text"], ALPHANUMERIC_BYTES)
            )
            rows = run_positions(np.diff(words.offsets))[0][word_indices]
            order = np.argsort(hashes, kind="stable")
            unique_indices = order[
                run_start_mask(hashes[order]) | run_start_mask(rows[order])
            ]
            is_harmless = batch["grade"].to_numpy()[rows[unique_indices]] == min_grade
            yield hashes[unique_indices], np.ones(
                len(unique_indices), np.int64
            ), is_harmless.astype(np.int64)

    partial_counts = sample.mapInArrow(
        lambda batches: sum_by_key(
            emit_doc_features(batches), ["feature", "docs", "harmless"]
        ),
        "feature bigint, docs bigint, harmless bigint",
    )
    doc_freq = F.sum("docs")
    lift = 1 - F.sum("harmless") / doc_freq / (grade_counts[min_grade] / n_docs)
    score = when(
        (doc_freq > 1) & (lift >= settings.min_lift),
        lift * sqrt(try_divide(doc_freq, n_docs - doc_freq)),
    )
    ranked = (
        partial_counts.groupBy("feature")
        .agg(score.alias("trend"))
        .dropna()
        .orderBy(desc("trend"), "feature")
    )
    return ranked.limit(settings.max_features).toArrow()["feature"].to_numpy()


def _encode_examples(
    sample: DataFrame, features: np.ndarray, window_words: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(features)
        for batch in slice_by_bytes(batches, "text"):
            windows = _extract_window_features(batch["text"], vocabulary, window_words)
            text_idx, window_idx = run_positions(np.diff(windows.offsets))
            offsets = np.searchsorted(windows.rows, np.arange(len(text_idx) + 1))
            labels = {
                "doc_id": batch["doc_id"].cast("int64").take(text_idx),
                "grade": batch["grade"].take(text_idx),
            }
            vectors = {
                "places": list_array(windows.places, offsets),
                "values": list_array(windows.values, offsets),
            }
            yield pa.record_batch({**labels, "window": window_idx, **vectors})

    schema = "doc_id bigint, grade double, window bigint, places array<bigint>, values array<double>"
    return sample.mapInArrow(encode_batches, schema)


def _maximize_likelihood(
    windows: _WindowFeatures,
    labels: np.ndarray,
    n_features: int,
    settings: SeverityTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by projected gradient descent. ``labels`` holds each text's zero-based grade index."""
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    optimizer = Adam(
        [np.zeros(n_features), np.log(label_cdf / (1 - label_cdf))],
        settings.learning_rate,
    )
    min_gaps = _MIN_THRESHOLD_GAP * np.arange(len(label_cdf))
    for _ in range(settings.steps):
        weights, thresholds = optimizer.weights
        scores, window_shares = windows.pooled(weights)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_below = _sigmoid(cutpoints[labels] - scores)
        p_above = _sigmoid(scores - cutpoints[labels + 1])
        gap_term = 1 / np.expm1(np.diff(cutpoints))[labels]
        window_grad = (
            np.repeat(p_above - p_below, np.diff(windows.offsets)) * window_shares
        )
        weight_grad = (
            np.bincount(
                windows.places, window_grad[windows.rows] * windows.values, n_features
            )
            + settings.penalty
        )
        threshold_grad = (
            np.bincount(labels, p_below + gap_term)[1:]
            - np.bincount(labels, p_above + gap_term)[:-1]
        )
        optimizer.step([weight_grad, threshold_grad])
        weights, thresholds = optimizer.weights
        optimizer.weights = [
            np.maximum(weights, 0),
            np.maximum.accumulate(thresholds - min_gaps) + min_gaps,
        ]
    return optimizer.weights[0], optimizer.weights[1]
