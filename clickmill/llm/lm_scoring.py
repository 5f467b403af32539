"""Score documents with a byte-level PPM language model of the corpus and a unigram word baseline.

The texts are scanned twice and never shuffled. The first pass counts n-grams and words. The second looks them up:
the most frequent keys in a size-bounded broadcast, and the rest through a join, which therefore has no hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from clickmill.llm.batches import list_array, slice_by_bytes, sum_by_key, value_counts
from clickmill.llm.corpus import text_or_empty
from clickmill.llm.ppm import MAX_ORDER, ngram_log_probabilities, extract_ngrams
from clickmill.llm.words import find_words
from clickmill.sources.storage import frees_scratch, materialize

# N-grams and words share one key space: n-gram keys are non-negative, and word keys are hashes with the sign bit set.
_SIGN_BIT = np.uint64(1 << 63)
_END_TOKEN = -1


@dataclass(frozen=True)
class ScoringConfig:
    """PPM context length in bytes, additive smoothing for word counts, and the maximum number of broadcast keys."""

    order: int = 4
    smoothing: float = 0.1
    broadcast_keys: int = 1 << 20

    def __post_init__(self):
        if not 0 <= self.order <= MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {MAX_ORDER}")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts)
    keys = np.insert(
        (words.hashes() | _SIGN_BIT).view(np.int64), words.offsets[1:], _END_TOKEN
    )
    return keys, words.offsets + np.arange(len(words.offsets))


def _select_texts(docs: DataFrame, learns: Column) -> DataFrame:
    held_out = ~coalesce(learns, lit(False))
    return docs.select(
        col("doc_id").cast("bigint"), held_out.alias("held_out"), text_or_empty()
    )


def count_corpus(
    docs: DataFrame, learns: Column, settings: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Count each n-gram and word ``key`` in the rows where ``learns`` is true (``trained``) and overall (``seen``)."""

    def count_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in slice_by_bytes(batches, "text"):
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            for weight, texts in (
                (1, batch["text"].filter(~held_out)),
                (0, batch["text"].filter(held_out)),
            ):
                if len(texts):
                    keys, counts = value_counts(
                        np.append(
                            _tokenize(texts)[0],
                            extract_ngrams(texts, settings.order)[0],
                        )
                    )
                    yield keys, counts * weight, counts

    partial_counts = _select_texts(docs, learns).mapInArrow(
        lambda batches: sum_by_key(count_keys(batches), ["key", "trained", "seen"]),
        "key bigint, trained bigint, seen bigint",
    )
    return partial_counts.groupBy("key").agg(
        F.sum("trained").alias("trained"), F.sum("seen").alias("seen")
    )


@frees_scratch
def score_documents(
    docs: DataFrame,
    learns: Column,
    settings: ScoringConfig = ScoringConfig(),
    pretrained: DataFrame | None = None,
) -> DataFrame:
    """Score every ``(doc_id, text)`` row with models trained on the rows where ``learns`` is true.

    ``pretrained`` adds the ``count_corpus`` output of another corpus, computed with the same order. Returns
    ``doc_id``, ``held_out`` and the following columns, computed over the full text with A-Z lowercased:

    - ``n_tokens``: number of words, split on ASCII whitespace, plus one end token;
    - ``n_known``: number of those tokens that occur in the training data;
    - ``train_tokens``: total number of training tokens;
    - ``base_score``: log10 probability under the smoothed unigram model;
    - ``score``: log10 probability of the bytes and the end marker under the PPM model;
    - ``bits_per_byte``: ``score`` expressed as a code length.

    A null text is treated as empty, so only its end marker is scored. Rows where ``learns`` is null are held out.
    IDs are passed through, including nulls, and duplicate rows are each counted and scored. Without training data,
    all bytes are equally likely. Other columns are ignored, and empty input gives empty output. Words are identified
    by 63-bit hashes.
    """
    counts = count_corpus(docs, learns, settings)
    if pretrained is not None:
        combined = counts.unionByName(pretrained.withColumn("seen", lit(0)))
        counts = combined.groupBy("key").agg(
            F.sum("trained").alias("trained"), F.sum("seen").alias("seen")
        )
    counts = materialize(counts)
    train_tokens, vocab_size, broadcast_min_count = _corpus_stats(
        counts, settings.broadcast_keys
    )

    words = counts.where(col("key") < 0)
    ngrams = counts.where(col("key") >= 0)
    ngrams = materialize(
        ngram_log_probabilities(ngrams, settings.order).join(
            ngrams.select("key", "seen"), "key"
        )
    )
    lookup = ngrams.unionByName(
        words.select("key", col("trained").cast("double").alias("value"), "seen")
    )
    frequent_lookup = (
        lookup.where(col("seen") >= broadcast_min_count)
        .select("key", "value")
        .toArrow()
    )
    rare_lookup = lookup.where(col("seen") < broadcast_min_count)

    partial_sums = _sum_frequent_keys(
        _select_texts(docs, learns), frequent_lookup, settings
    )
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    is_word, value = col("key") < 0, col("value")
    rare = partial_sums.select(
        "row", explode(concat("rare_words", "rare_grams")).alias("key")
    ).join(rare_lookup, "key")
    rare = rare.groupBy("row").agg(
        count_if(is_word & (value > 0)).alias("rare_known"),
        F.sum(when(is_word, log10(value + settings.smoothing))).alias("rare_word_sum"),
        F.sum(when(~is_word, value)).alias("rare_gram_sum"),
    )

    def total(name: str) -> Column:
        return col(name) + zeroifnull(f"rare_{name}")

    normalizer = train_tokens + settings.smoothing * (vocab_size + 1)
    return partial_sums.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        total("known").alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (total("word_sum") - col("n_tokens") * log10(lit(normalizer))).alias(
            "base_score"
        ),
        total("gram_sum").alias("score"),
        (-total("gram_sum") * log2(lit(10.0)) / col("n_grams")).alias("bits_per_byte"),
    )


def _corpus_stats(counts: DataFrame, broadcast_keys: int) -> tuple[int, int, int]:
    """Return the training token count, vocabulary size, and a count threshold met by at most ``broadcast_keys`` keys."""
    train_word_count = when((col("key") < 0) & (col("trained") > 0), col("trained"))
    by_magnitude = counts.groupBy(length(F.bin("seen"))).agg(
        F.max("seen"),
        count("*"),
        zeroifnull(F.sum(train_word_count)),
        count(train_word_count),
    )
    train_tokens = 0
    vocab_size = 0
    total_keys = 0
    broadcast_min_count = 1
    for _, max_seen, n_keys, n_tokens, n_distinct in sorted(
        by_magnitude.collect(), reverse=True
    ):
        train_tokens = train_tokens + n_tokens
        vocab_size = vocab_size + n_distinct
        total_keys = total_keys + n_keys
        if total_keys > broadcast_keys:
            broadcast_min_count = max(broadcast_min_count, max_seen + 1)
    return train_tokens, vocab_size, broadcast_min_count


def _sum_frequent_keys(
    texts: DataFrame, frequent_lookup: pa.Table, settings: ScoringConfig
) -> DataFrame:
    """Return each text's partial sums over the keys in ``frequent_lookup``, and arrays of its remaining keys."""
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (frequent_lookup["key"].to_numpy(), frequent_lookup["value"].to_numpy())
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, values = broadcast_lookup.value
        index = pd.Index(keys)
        # Missing keys get index -1, so append a zero to keep them from affecting the sums.
        ngram_values = np.append(values, 0)
        word_values = np.append(np.log10(np.maximum(values, 0) + settings.smoothing), 0)

        def look_up(
            keys: np.ndarray, offsets: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
            indices = index.get_indexer(keys)
            missing = np.flatnonzero(indices < 0)
            return (
                indices,
                offsets,
                list_array(keys[missing], np.searchsorted(missing, offsets)),
            )

        for batch in slice_by_bytes(batches, "text"):
            word_indices, word_offsets, rare_words = look_up(*_tokenize(batch["text"]))
            ngram_indices, ngram_offsets, rare_ngrams = look_up(
                *extract_ngrams(batch["text"], settings.order)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": np.diff(word_offsets),
                    "n_grams": np.diff(ngram_offsets),
                    "known": np.add.reduceat(
                        ngram_values[word_indices] > 0,
                        word_offsets[:-1],
                        dtype=np.int64,
                    ),
                    "word_sum": np.add.reduceat(
                        word_values[word_indices], word_offsets[:-1]
                    ),
                    "gram_sum": np.add.reduceat(
                        ngram_values[ngram_indices], ngram_offsets[:-1]
                    ),
                    "rare_words": rare_words,
                    "rare_grams": rare_ngrams,
                }
            )

    return texts.mapInArrow(
        compute_partial_sums,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_grams bigint, known bigint, word_sum double, "
        "gram_sum double, rare_words array<bigint>, rare_grams array<bigint>",
    )
