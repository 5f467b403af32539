"""Language identification with per-span labels, including for mixed-language text.

A word's script restricts its candidates to the languages written in that script. If several remain, they are scored
by naive Bayes over the word's character n-grams. The Viterbi algorithm then labels every word in the text, applying
a penalty for each language switch.

Training counts n-grams per task in a single pass and sums the counts in Spark. Neither training nor prediction
shuffles text. Long texts are scored in chunks, so task memory does not scale with text length times language count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct

from clickmill.arrays import lengths_to_offsets
from clickmill.llm.batches import SLICE_BYTES, list_array, slice_by_bytes
from clickmill.llm.corpus import text_or_empty, unwrap_row
from clickmill.llm.scripts import SCRIPTS, CodePointTables, ScriptWords
from clickmill.llm.viterbi import Spans, decode_spans
from clickmill.sources.tables import create_local_df

UNDETERMINED = "und"

# Fixed-point scale: log odds are quantized to this many integer steps per nat so that their sums are exact.
STEPS_PER_NAT = 256

_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: bigint, stop: bigint, lang: string>>>"
_MODEL_SCHEMA = (
    "place int, lang string, scripts array<string>, longest_gram int, weights binary"
)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training parameters for the language identification model.

    N-grams of up to ``longest_gram`` characters, including word boundaries, are hashed into ``2 ** bucket_bits``
    buckets. With the defaults, the model is at most 64 MB for ``max_languages``; more labels than that raise an error.
    A language is a candidate for each script that accounts for at least ``min_script_share`` of its letters.
    ``smoothing`` is the weight with which the mean frequencies across languages are mixed into each language's own.
    """

    longest_gram: int = 4
    bucket_bits: int = 17
    max_languages: int = 256
    min_script_share: float = 0.05
    smoothing: float = 0.02


@dataclass(frozen=True)
class LanguageSwitchConfig:
    """A language switch costs ``penalty`` nats; ``word_evidence`` caps a single word's evidence against a language."""

    penalty: float = 12.0
    word_evidence: float = 6.0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Languages (most frequent first), a ``candidates[script, language]`` mask and log odds ``weights[bucket, language]``."""

    languages: list[str]
    candidates: np.ndarray
    weights: np.ndarray
    longest_gram: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table with one row per language."""
        scripts = (np.array(SCRIPTS)[column].tolist() for column in self.candidates.T)
        rows = [
            (
                lang_idx,
                lang,
                lang_scripts,
                self.longest_gram,
                weights.astype("<i2").tobytes(),
            )
            for lang_idx, (lang, lang_scripts, weights) in enumerate(
                zip(self.languages, scripts, self.weights.T)
            )
        ]
        create_local_df(spark, rows, _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
        candidates = np.column_stack([np.isin(SCRIPTS, row.scripts) for row in rows])
        weights = np.column_stack([np.frombuffer(row.weights, "<i2") for row in rows])
        return cls(
            [row.lang for row in rows], candidates, weights, rows[0].longest_gram
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model on the full text of every ``(text, lang)`` row; no other column is read.

    Rows with a null label or no letters are ignored, and rows are not deduplicated. If there is no usable training
    data, the model predicts 'und' for every text.
    """
    labelled = docs.select(text_or_empty(), col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    languages = sorted(
        lang
        for (lang,) in labelled.select("lang")
        .distinct()
        .take(settings.max_languages + 1)
    )
    if len(languages) > settings.max_languages:
        raise ValueError(
            f"lang has more than max_languages = {settings.max_languages} values"
        )

    counts = _count_ngrams(labelled, languages, settings)
    letter_counts, ngram_counts = np.hsplit(counts, [len(SCRIPTS)])
    letter_totals = letter_counts.sum(axis=1)
    lang_indices = [
        lang_idx
        for lang_idx in np.argsort(-letter_totals, kind="stable")
        if letter_totals[lang_idx]
    ]
    if not lang_indices:
        return LanguageModel(
            [UNDETERMINED],
            np.zeros((len(SCRIPTS), 1), bool),
            np.zeros((2, 1), np.int16),
            1,
        )

    freqs = ngram_counts[lang_indices] / ngram_counts[lang_indices].sum(
        axis=1, keepdims=True
    )
    mean_freqs = freqs.mean(axis=0)
    lift = np.divide(freqs, mean_freqs, out=np.ones_like(freqs), where=mean_freqs > 0)
    # Each letter appears in n-grams of every length, so divide by the number of lengths to avoid overcounting it.
    log_odds = (
        np.log(settings.smoothing + (1 - settings.smoothing) * lift)
        / settings.longest_gram
    )
    return LanguageModel(
        [languages[lang_idx] for lang_idx in lang_indices],
        letter_counts[lang_indices].T
        >= np.maximum(settings.min_script_share * letter_totals[lang_indices], 1),
        np.rint(STEPS_PER_NAT * log_odds.T).astype(np.int16),
        settings.longest_gram,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_config: LanguageSwitchConfig = LanguageSwitchConfig(),
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to each row, based only on its full ``text``.

    ``spans`` lists ``(start, stop, lang)`` with zero-based code point offsets. ``lang_pred`` is the language with the
    most letters across the spans, with ties going to the language more frequent in training. ``score``, from 0 to 1,
    is its share of the letters, each weighted by the probability of its span. Existing columns with these names are
    overwritten.

    A text that is null or has no letters gets 'und' with score 0. Words in a script with no candidate language take
    the label of their neighbours, falling back to the most frequent language. Rows are processed independently, and
    empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    slice_bytes = SLICE_BYTES * 8 // max(len(model.languages), 8)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = _LanguageLabeller(
            LanguageModel(**broadcast_model.value), switch_config, 2 * slice_bytes
        )
        for texts in batches:
            chunks = slice_by_bytes(
                [pa.record_batch({"text": texts})], "text", slice_bytes
            )
            yield pa.concat_arrays([labeller.label(chunk["text"]) for chunk in chunks])

    predictions = docs.select(
        struct("*").alias("row"), predict_udf(text_or_empty()).alias("found")
    )
    return unwrap_row(
        predictions,
        lang_pred=col("found.lang"),
        score=col("found.score"),
        spans=col("found.spans"),
    )


def _ngram_buckets(
    letters: np.ndarray, max_length: int, buckets: int
) -> Iterator[np.ndarray]:
    """For each length, yield the hash bucket of the within-word n-gram ending at each letter of ``ScriptWords.spelt``."""
    continues_word = letters[:-1] != 0
    hashes = np.zeros_like(letters)
    for length in range(1, max_length + 1):
        prefix_hashes = np.zeros_like(letters)
        np.multiply(hashes[:-1], continues_word, out=prefix_hashes[1:])
        hashes = (
            (prefix_hashes ^ prefix_hashes >> 15) + letters + (length << 24)
        ) * np.uint32(0x9E3779B1)
        yield hashes >> 33 - buckets.bit_length()


def _count_ngrams(
    labelled: DataFrame, languages: list[str], settings: LanguageTrainingConfig
) -> np.ndarray:
    """Return a matrix with one row per language: letter counts per script, followed by n-gram counts per bucket."""
    buckets = 1 << settings.bucket_bits
    shape = (len(languages), len(SCRIPTS) + buckets)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code_point_tables = CodePointTables()
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                letter_counts, ngram_counts = np.split(
                    counts[languages.index(lang)], [len(SCRIPTS)]
                )
                chunks = slice_by_bytes(
                    [batch.filter(pc.equal(batch["lang"], lang))], "text"
                )
                for words in (
                    piece
                    for chunk in chunks
                    for piece in code_point_tables.words(chunk["text"]).pieces(
                        SLICE_BYTES
                    )
                ):
                    np.add.at(letter_counts, words.scripts, words.lengths)
                    for bucket_ids in _ngram_buckets(
                        words.spelt(), settings.longest_gram, buckets
                    ):
                        ngram_counts += np.bincount(bucket_ids, minlength=buckets)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    totals = (
        labelled.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(shape, np.int64)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _span_probabilities(pieces: Iterable[np.ndarray], spans: Spans) -> np.ndarray:
    """Return the probability of each span's language, given the scores of all its words."""
    probabilities = np.empty(len(spans.lasts))
    offset = 0
    carry = 0
    for scores in pieces:
        ending_spans = slice(
            *np.searchsorted(spans.lasts, [offset, offset + len(scores)])
        )
        boundaries = np.append(0, spans.lasts[ending_spans] + 1 - offset)
        sums = np.add.reduceat(
            np.pad(scores, ((0, 1), (0, 0))), boundaries, dtype=np.int64
        )
        sums[0] += carry
        logits = sums[:-1] / STEPS_PER_NAT
        carry = sums[-1]
        offset = offset + len(scores)
        label_logits = logits[np.arange(len(logits)), spans.labels[ending_spans]]
        probabilities[ending_spans] = np.exp(
            label_logits - np.logaddexp.reduce(logits, axis=1)
        )
    return probabilities


class _LanguageLabeller:
    """Per-task language labeller. Holds scores for about ``piece_size`` code points in memory at a time."""

    def __init__(
        self, model: LanguageModel, switch_config: LanguageSwitchConfig, piece_size: int
    ):
        self._model = model
        self._alphabet = CodePointTables()
        self._piece_size = piece_size
        self._names = pa.array([*model.languages, UNDETERMINED])
        self._penalty = round(STEPS_PER_NAT * switch_config.penalty)
        self._word_evidence = round(STEPS_PER_NAT * switch_config.word_evidence)
        self._weights = [
            model.weights.compress(candidates, axis=1)
            for candidates in model.candidates
        ]

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return each word's log odds per language, relative to its best. Non-candidates score too low to be decoded."""
        scores = np.zeros((len(words.scripts), len(self._model.languages)), np.int32)
        for script in np.flatnonzero(np.bincount(words.scripts)):
            word_indices, weights = (
                np.flatnonzero(words.scripts == script),
                self._weights[script],
            )
            buckets, num_candidates = weights.shape
            candidate_scores = np.zeros((len(word_indices), num_candidates), np.int32)
            if num_candidates > 1:
                ngram_buckets = _ngram_buckets(
                    words.spelt(word_indices), self._model.longest_gram, buckets
                )
                letter_scores = sum(
                    weights.take(bucket_ids, axis=0) for bucket_ids in ngram_buckets
                )
                sums = np.add.reduceat(
                    letter_scores,
                    lengths_to_offsets(words.lengths[word_indices] + 1)[:-1],
                    dtype=np.int64,
                )
                candidate_scores = np.maximum(
                    sums - sums.max(axis=1, keepdims=True), -self._word_evidence
                )
            if num_candidates:
                scores[word_indices] = -2 * self._penalty - self._word_evidence - 1
                scores[np.ix_(word_indices, self._model.candidates[script])] = (
                    candidate_scores
                )
        return scores

    def label(self, texts: pa.Array) -> pa.Array:
        words = self._alphabet.words(texts)
        pieces = words.pieces(self._piece_size)
        # The scores are needed twice. Cache them if there is only one piece; otherwise recompute them.
        cached_scores = [self.word_scores(words)] if len(pieces) == 1 else None
        spans = decode_spans(
            cached_scores or map(self.word_scores, pieces),
            words.word_offsets,
            self._penalty,
        )
        probabilities = _span_probabilities(
            cached_scores or map(self.word_scores, pieces), spans
        )

        span_letter_counts = np.add.reduceat(words.lengths, spans.firsts)
        letter_counts, weighted_counts = np.zeros(
            (2, len(texts), len(self._model.languages))
        )
        np.add.at(letter_counts, (spans.texts, spans.labels), span_letter_counts)
        np.add.at(
            weighted_counts,
            (spans.texts, spans.labels),
            span_letter_counts * np.minimum(probabilities, 1),
        )

        best_lang = letter_counts.argmax(axis=1)
        totals = letter_counts.sum(axis=1)
        text_offsets = words.point_offsets[spans.texts]
        span_columns = {
            "start": words.starts[spans.firsts] - text_offsets,
            "stop": (words.starts + words.lengths)[spans.lasts] - text_offsets,
            "lang": self._names.take(spans.labels),
        }
        predictions = {
            "lang": self._names.take(
                np.where(totals > 0, best_lang, len(self._names) - 1)
            ),
            "score": weighted_counts[np.arange(len(best_lang)), best_lang]
            / np.maximum(totals, 1)
            * self._model.candidates.any(),
            "spans": list_array(
                pa.record_batch(span_columns).to_struct_array(),
                np.searchsorted(spans.texts, np.arange(len(texts) + 1)),
            ),
        }
        return pa.record_batch(predictions).to_struct_array()
