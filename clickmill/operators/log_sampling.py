"""Deterministic sampling of a log with no unique key, shuffling little more than one hash per row.

Duplicate rows are indistinguishable, but each must be sampled independently. Duplicates are therefore counted, and
each is sampled based on the row hash and its duplicate index. The hash alone determines the index of the first
sampled duplicate, if that many exist. At low sampling fractions that index far exceeds the duplicate count of
nearly every row, so those rows are counted by hash only, without shuffling their columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickmill.functions import draws
from clickmill.operators.joins import join_dimension, shuffle_partitions
from clickmill.sources.storage import materialize

# Rows with up to this many duplicates are sampled in a single pass over the log.
TYPICAL_DUPLICATE_COUNT = 64

# Duplicate indices are generated in batches of this size, which bounds array and task sizes.
_DUPLICATES_PER_BATCH = 10_000


def sample_log(
    df: DataFrame,
    always_keep: Column,
    fraction: float,
    seed: draws.Seed,
    usual_copies: int = TYPICAL_DUPLICATE_COUNT,
) -> DataFrame:
    """Keep all rows matching ``always_keep``, and sample every other row or duplicate with probability ``fraction``.

    The sample depends only on the data and the seed, not on row order, partitioning or ``usual_copies``. The log
    is scanned a second time only if a row with more than ``usual_copies`` duplicates is sampled. The result is
    backed by scratch tables, so using it does not rescan the log.
    """
    hashed = df.select(
        xxhash64(*df.columns).alias("digest"),
        always_keep.eqNullSafe(True).alias("always"),
        struct("*").alias("row"),
    )
    first_sampled_idx = when(col("always"), 0).otherwise(
        draws.sample_geometric(fraction, seed, "digest")
    )
    last_idx = col("count") - 1
    is_hot = col("count") > usual_copies

    def find_sampled_groups(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(hashed.columns).count().filter(first_sampled_idx <= last_idx)
        )

    def sample_duplicates(batches: DataFrame) -> DataFrame:
        indices = sequence(
            "start", least(col("start") + _DUPLICATES_PER_BATCH - 1, last_idx)
        )
        is_sampled = (
            col("always")
            | (col("copy") == first_sampled_idx)
            | (draws.uniform(seed, "digest", "copy") < fraction)
        )
        return (
            batches.withColumn("copy", explode(indices))
            .filter(is_sampled)
            .select("row.*")
        )

    def split_into_batches(counts: DataFrame) -> DataFrame:
        return counts.withColumn(
            "start",
            explode(sequence(first_sampled_idx, last_idx, lit(_DUPLICATES_PER_BATCH))),
        )

    groups = materialize(
        find_sampled_groups(
            hashed.withColumn("row", when(first_sampled_idx < usual_copies, col("row")))
        )
    )
    sample = sample_duplicates(split_into_batches(groups.filter(~is_hot)))
    hot_hashes = groups.filter(is_hot).select("digest")
    if hot_hashes.isEmpty():
        return sample

    # Recount heavily duplicated rows with their full columns, because different rows can have colliding hashes.
    hot_groups = find_sampled_groups(
        join_dimension(hashed, materialize(hot_hashes), ["digest"], "left_semi")
    ).filter(is_hot)
    batches = split_into_batches(hot_groups).repartition(
        shuffle_partitions(df.sparkSession), "digest", "start"
    )
    return sample.union(materialize(sample_duplicates(batches)))
