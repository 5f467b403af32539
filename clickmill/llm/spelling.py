"""Group words within edit distance 1 under their most frequent spelling, using a permuterm index (Garfield, 1976).

A terminated word is rotated until the edited letter comes last: 'colour' becomes 'r$colou'. The rotations of all
words that differ only in that letter then share the prefix 'r$colo', which is also a full rotation of the word with
that letter deleted. Partitioning by prefix therefore co-locates neighbours, and one scan per partition finds them.
A partition has at most one member per letter of the alphabet, and is aggregated without generating pairs.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    substring,
    when,
    zeroifnull,
)

from clickmill.functions.text import lower_ascii
from clickmill.llm.corpus import text_or_empty
from clickmill.operators.joins import lookup_join
from clickmill.operators.ordering import add_row_numbers
from clickmill.sources.storage import frees_scratch, materialize

_TERMINATOR = "\n"

# Longer prefixes are hashed; otherwise a word's rotations would take space quadratic in its length.
_MAX_LITERAL_PREFIX_LENGTH = 64
_DIGEST_BYTES = 16

# ``skips`` marks a rotation whose last letter was dropped, and ``doubles`` marks that this letter repeats the previous
# one. Deleting either of the repeated letters gives the same word, which must be counted only once.
_ROTATION_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "prefix": pa.string(),
        "skips": pa.bool_(),
        "doubles": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SpellingConfig:
    """Settings for word extraction and variant grouping.

    A word is a run of ``letters`` (a regex character class) with at least ``min_length`` code points and ``min_count``
    occurrences. It is a variant of a neighbour that is at least ``min_ratio`` times as frequent.
    """

    letters: str = r"[A-Za-zÀ-ÿ]"
    min_length: int = 7
    min_count: int = 2
    min_ratio: int = 10

    def __post_init__(self):
        if self.min_length < 1 or self.min_ratio < 2:
            raise ValueError(
                "a word needs a letter, and a form must be at least twice as common as its variants"
            )


def extract_words(
    docs: DataFrame, settings: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return ``(doc_id, word)`` for every run of at least ``min_length`` letters, with A-Z lower-cased.

    A null text yields no words. Ids are passed through, including nulls, and duplicate rows are not deduplicated.
    """
    matches = regexp_extract_all(
        text_or_empty(), lit(f"{settings.letters}{{{settings.min_length},}}"), 0
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lower_ascii(col("word"))
    )


def count_words(
    occurrences: DataFrame, settings: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its occurrence count ``n``."""
    counts = (
        occurrences.filter(F.length("word") >= settings.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= settings.min_count)


@frees_scratch
def group_variants(
    occurrences: DataFrame, settings: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Map each word from ``count_words`` to its canonical spelling. Words must not contain a line feed.

    In addition to ``word`` and ``n``, each row has ``n_near``, the number of words one code point insertion, deletion
    or substitution away. ``form`` is the most frequent of these, with ties broken by code point order, provided its
    count ``form_n`` meets ``min_ratio``; otherwise both are null. ``root`` is the end of the chain of forms, or the
    word itself if it has no form.

    Null words and all other columns are ignored. Words may have any length, and empty input gives empty output.
    """
    words = add_row_numbers(
        count_words(occurrences, settings), [desc("n"), "word"], "rank"
    ).rows
    with_neighbours = words.join(
        _aggregate_neighbours(_rotations(words)), "rank", "left"
    )
    forms = words.select(
        col("rank").alias("best_rank"),
        col("word").alias("form"),
        col("n").alias("form_n"),
    )
    meets_min_ratio = col("form_n") >= settings.min_ratio * col("n")
    variants = materialize(
        lookup_join(
            materialize(with_neighbours), forms, ["best_rank"], where=meets_min_ratio
        )
    )

    with_roots = variants.join(
        _resolve_roots(variants, settings.min_ratio), "word", "left"
    )
    root = coalesce("root", "word").alias("root")
    n_near = zeroifnull("n_near").alias("n_near")
    return with_roots.select("word", "form", root, "n", n_near, "form_n")


def _rotations(words: DataFrame) -> DataFrame:
    """Generate each word's rotations, both in full and with the last letter dropped (unless it is the terminator)."""
    length, shift = F.length("word"), col("turn")
    cyclic_word = concat("word", lit(_TERMINATOR), "word")

    def build_prefixes(drop_last: bool, prefix_length: Column) -> DataFrame:
        shifts = explode(sequence(lit(int(drop_last)), length))
        is_repeat = (
            lit(drop_last)
            & (shift > 1)
            & (substring("word", shift, 1) == substring("word", shift - 1, 1))
        )
        exploded = words.filter(prefix_length <= _MAX_LITERAL_PREFIX_LENGTH).select(
            "rank", "word", shifts.alias("turn")
        )
        return exploded.select(
            "rank",
            substring(cyclic_word, shift + 1, prefix_length),
            lit(drop_last),
            is_repeat,
        )

    long_words = words.filter(length >= _MAX_LITERAL_PREFIX_LENGTH).select(
        "rank", "word"
    )
    hashed = long_words.mapInArrow(
        _hash_rotations, "rank bigint, prefix string, skips boolean, doubles boolean"
    )
    return hashed.union(build_prefixes(False, length + 1)).union(
        build_prefixes(True, length)
    )


def _hash_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash rotations in linear time. Each is a word suffix plus a word prefix, so two incremental hashes cover all."""

    def cumulative_digests(letters: Iterable[str]) -> bytearray:
        hasher = hashlib.blake2b(digest_size=_DIGEST_BYTES)
        digests = bytearray(hasher.digest())
        for letter in letters:
            hasher.update(letter.encode())
            digests += hasher.digest()
        return digests

    def get_digest(digests: bytearray, n_letters: int) -> str:
        return digests[
            n_letters * _DIGEST_BYTES : (n_letters + 1) * _DIGEST_BYTES
        ].hex()

    def iter_rotations(rank: int, word: str) -> Iterator[tuple]:
        prefix_digests = cumulative_digests(word)
        suffix_digests = cumulative_digests(reversed(word))
        for shift in range(len(word) + 1):
            suffix_digest = get_digest(suffix_digests, len(word) - shift)
            yield rank, suffix_digest + get_digest(prefix_digests, shift), False, False
            if shift and len(word) > _MAX_LITERAL_PREFIX_LENGTH:
                is_repeat = shift > 1 and word[shift - 1] == word[shift - 2]
                yield rank, suffix_digest + get_digest(
                    prefix_digests, shift - 1
                ), True, is_repeat

    rows = (
        row
        for batch in batches
        for record in batch.to_pylist()
        for row in iter_rotations(**record)
    )
    for batch_rows in batched(rows, 10_000):
        yield pa.record_batch(list(zip(*batch_rows)), schema=_ROTATION_SCHEMA)


def _aggregate_neighbours(rotations: DataFrame) -> DataFrame:
    """For each word with neighbours, return their count and their lowest rank, if it is below the word's own."""
    window = Window.partitionBy("prefix")
    is_truncated = col("skips")
    rank = col("rank")
    is_insertion = is_truncated & ~col("doubles")
    stats = rotations.withColumns(
        {
            "longer": count_if(is_truncated).over(window),
            "shorter": count_if(~is_truncated).over(window),
            "insertions": count_if(is_insertion).over(window),
            "top": F.min(rank).over(window),
        }
    )
    n_edits = col("longer") - 1 + when(is_insertion, col("shorter")).otherwise(0)
    matched = stats.withColumn(
        "met", when(is_truncated, n_edits).otherwise(col("insertions"))
    ).filter(col("met") > 0)
    best_rank = F.min(when(col("top") < rank, col("top")))
    return matched.groupBy("rank").agg(
        F.sum("met").alias("n_near"), best_rank.alias("best_rank")
    )


def _resolve_roots(variants: DataFrame, min_ratio: int) -> DataFrame:
    """Return ``(word, root)`` for the words that have a form, using pointer jumping.

    Counts grow geometrically along a chain, so a few iterations are enough.
    """
    variants = variants.filter(col("form").isNotNull())
    min_count, max_count = variants.agg(F.min("n"), F.max("form_n")).first()
    edges = variants.select("word", col("form").alias("root"))
    hops = 1
    while min_count and min_count * min_ratio ** (hops + 1) <= max_count:
        joined = lookup_join(edges, edges.toDF("root", "next"), ["root"])
        edges = materialize(
            joined.select("word", coalesce("next", "root").alias("root"))
        )
        hops = 2 * hops
    return edges
