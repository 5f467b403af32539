"""Skew-tolerant equi-joins.

Placeholder device ids, null click ids and the largest apps are all hot keys. Adaptive query execution (AQE) splits
skewed partitions only when both sides come directly from a shuffle. That is not the case when joining with an
aggregate, so hot keys are salted. The salt is a hash of the row, which keeps task retries deterministic. Exact
duplicates therefore share a salt, but both sides of a salted join do come from a shuffle, so AQE can split them.
"""

import operator
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from clickmill.functions import draws
from clickmill.sources.storage import materialize

SALT_COLUMN = "_salt"

# Up to this stored size, broadcasting a dimension table is always cheaper than shuffling the fact table.
MAX_DIMENSION_BYTES = 32 * 1024 * 1024

# Rows can compress extremely well in storage, so the row count is capped too.
MAX_DIMENSION_ROWS = 2_000_000

# Keys with less than 1/MAX_HOT_KEYS of the rows are never salted, which bounds the number of hot keys.
MAX_HOT_KEYS = 1000

# Large enough that even the least frequent hot key is expected to be sampled 200 times.
_HOT_KEY_SAMPLE_ROWS = 200 * MAX_HOT_KEYS

# Bloom filter sizing: keys per 64-bit word and bits set per key. The false positive rate is about 3%.
_KEYS_PER_WORD, _BITS_PER_KEY = 8, 4


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's auto-broadcast join threshold."""
    return (
        _estimate_size_in_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def take_census(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], tasks: int | None = None
) -> list[list[int]]:
    """Return the hashes of the hot keys for each set of key columns.

    A key is hot if it alone would fill half of one of the ``tasks`` partitions. All key sets share a single sample.
    The hashes only determine which keys are salted, so a misclassified key does not affect join results.
    """
    min_fraction = max(
        0.5 / (tasks or shuffle_partitions(rows.sparkSession)), 1 / MAX_HOT_KEYS
    )
    row_count = max(rows.count(), 1)
    sample_size = min(row_count, _HOT_KEY_SAMPLE_ROWS)
    sample = rows.select(
        *dict.fromkeys(key for keys in key_sets for key in keys)
    ).sample(sample_size / row_count, seed=0)
    hashes = sample.select(posexplode(array(*(xxhash64(*keys) for keys in key_sets))))
    hot_keys = (
        hashes.groupBy(hashes.columns)
        .count()
        .filter(col("count") >= min_fraction * sample_size)
        .collect()
    )
    return [
        sorted(key_hash for set_idx, key_hash, _ in hot_keys if set_idx == i)
        for i in range(len(key_sets))
    ]


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> list[int]:
    """Return the hashes of the hot keys for a single set of key columns. See ``take_census``."""
    return take_census(rows, [keys], tasks)[0]


def has_key_in(keys: Sequence[str], hashes: Collection[int]) -> Column:
    """Return a predicate for rows whose key hash is in ``hashes``, as returned by ``find_hot_keys``."""
    return xxhash64(*keys).isin(list(hashes))


def salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    is_hot: Column,
    salts: int,
    hash_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Spread hot-key fact rows over ``salts`` values of ``SALT_COLUMN`` and replicate their lookup rows per salt."""
    fact_salt = when(
        is_hot, draws.below(salts, "salt", *hash_cols).cast("int")
    ).otherwise(0)
    lookup_salts = sequence(lit(0), when(is_hot, salts - 1).otherwise(0))
    return facts.withColumn(SALT_COLUMN, fact_salt), lookup.withColumn(
        SALT_COLUMN, explode(lookup_salts)
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table with a lookup of any size. The result is the same as for a plain join.

    A lookup within the broadcast threshold is broadcast. A larger one is shuffled, with the fact table's hot keys
    salted. ``how`` is 'left', 'inner', 'left_semi' or 'left_anti', and ``where`` is an additional join condition.
    When chaining joins, pass the original fact table as ``census`` to detect hot keys on it without executing the
    upstream joins. Streaming DataFrames cannot be counted, so they are joined without salting.
    """
    census = facts if census is None else census
    hot_keys = (
        []
        if census.isStreaming or is_broadcastable(lookup)
        else find_hot_keys(census, keys)
    )
    return _join(
        *_salted(facts, lookup, keys, hot_keys, census), how, where, match_nulls
    )


def join_lookups(
    facts: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Left-join each ``(lookup, keys)`` as ``lookup_join`` does, sampling the fact table for hot keys only once.

    Lookups that need a shuffle are joined first, while the rows are still narrow.
    """
    small, large = [], []
    for lookup, keys in lookups:
        (small if is_broadcastable(lookup) else large).append((lookup, keys))
    hot_key_sets = take_census(facts, [keys for _, keys in large]) if large else []
    joined = facts
    for (lookup, keys), hot_keys in zip_longest(large + small, hot_key_sets):
        joined = _join(
            *_salted(joined, lookup, keys, hot_keys, facts), "left", None, False
        )
    return joined


def _salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: Collection[int] | None,
    census: DataFrame,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of the join and the join keys, with any ``hot_keys`` salted."""
    keys = list(keys)
    if facts.select(keys).dtypes != lookup.select(keys).dtypes:
        raise TypeError(
            f"the keys {keys} must have the same types on both sides, so that they hash alike"
        )
    if not hot_keys:
        return facts, lookup, keys
    atomic_cols = {
        field.name for field in census.schema if isinstance(field.dataType, AtomicType)
    }
    hash_cols = [name for name in facts.columns if name in atomic_cols]
    num_salts = shuffle_partitions(facts.sparkSession)
    return *salt_hot_keys(
        facts, lookup, has_key_in(keys, hot_keys), num_salts, hash_cols
    ), [*keys, SALT_COLUMN]


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a fact table with a dimension that does not grow with traffic, such as the app catalogue or a vocabulary.

    The dimension is broadcast if it is within ``MAX_DIMENSION_BYTES`` and ``MAX_DIMENSION_ROWS``. Otherwise this
    falls back to ``lookup_join``.
    """
    is_small = _estimate_size_in_bytes(dimension) <= MAX_DIMENSION_BYTES
    if not (
        is_small
        and (is_broadcastable(dimension) or dimension.count() <= MAX_DIMENSION_ROWS)
    ):
        return lookup_join(facts, dimension, keys, how, match_nulls=match_nulls)
    return _join(facts, broadcast(dimension), keys, how, None, match_nulls)


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
    match_nulls: bool,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) if match_nulls else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    condition = reduce(
        operator.and_, conditions if where is None else [*conditions, where]
    )
    return facts.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        SALT_COLUMN, *key_aliases.values()
    )


def sieve(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts``, without shuffling it, into rows that may match ``lookup`` and rows that definitely do not.

    Only the first DataFrame needs to be joined. The split uses a broadcast Bloom filter capped at the dimension size
    limits: beyond about 16 million keys the false positive rate rises, but there are never false negatives. If
    ``lookup`` is itself broadcastable, there is no shuffle to avoid and all rows are returned as possible matches.
    """
    max_words = min(MAX_DIMENSION_ROWS, MAX_DIMENSION_BYTES // 16)
    if (
        max_words < 1
        or facts.select(*keys).dtypes != lookup.select(*keys).dtypes
        or is_broadcastable(lookup)
    ):
        return facts, facts.filter(lit(False))

    key_hash = xxhash64(*keys)
    num_words = min(lookup.count() // _KEYS_PER_WORD + 1, max_words)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_idx = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), num_words)
    bloom_filter = broadcast(
        materialize(
            lookup.groupBy(word_idx.alias("_word_no")).agg(bit_or(mask).alias("_word"))
        )
    )
    might_match = (word_idx == col("_word_no")) & (
        bitwise_not("_word").bitwiseAND(mask) == 0
    )
    return facts.join(bloom_filter, might_match, "left_semi"), facts.join(
        bloom_filter, might_match, "left_anti"
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    where: Column,
    where_cols: Sequence[str],
) -> DataFrame:
    """Left-join two logs, either of which may have hot keys.

    For keys that are hot on the right, the sides are swapped: the right rows are salted and the left rows are
    replicated. Unmatched left rows for those keys are found with a separate anti join against the distinct values
    of ``where_cols``, the right-side columns that ``where`` references.
    """
    right_hot_keys = [] if is_broadcastable(right) else find_hot_keys(right, keys)
    if not right_hot_keys:
        return lookup_join(left, right, keys, where=where)

    is_hot = has_key_in(keys, right_hot_keys)
    non_hot_joined = lookup_join(
        left.filter(~is_hot), right.filter(~is_hot), keys, where=where
    )
    left = left.filter(is_hot)
    right = right.filter(is_hot)
    matched = lookup_join(right, left, keys, "inner", where=where)
    unmatched = lookup_join(
        left,
        right.select(*keys, *where_cols).distinct(),
        keys,
        "left_anti",
        where=where,
    )
    return non_hot_joined.unionByName(matched).unionByName(
        unmatched, allowMissingColumns=True
    )
