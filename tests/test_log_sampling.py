"""Tests for deterministic sampling of a log with no primary key.

Duplicate rows are sampled independently, and most rows are counted by hash rather than shuffled in full.
"""

from collections import Counter
from math import comb

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, sha2

from clickmill.functions import draws
from clickmill.operators.log_sampling import sample_log
from clickmill.sources.tables import create_local_df
from tests.support import is_within_binomial_tolerance, collect_sorted_rows


def replicate_rows(df, num_copies):
    return df.withColumn("nth", explode(sequence(lit(1), lit(num_copies)))).drop(
        "nth", "copies"
    )


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by all jobs in the session so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_failure_counts_follow_geometric_distribution(spark):
    counts = dict(
        collect_sorted_rows(
            spark.range(40_000)
            .groupBy(draws.sample_geometric(0.25, 1, "id").alias("failures"))
            .count()
        )
    )
    assert all(
        is_within_binomial_tolerance(counts[k], 40_000, 0.25 * 0.75**k)
        for k in range(12)
    )
    edge_cases = (
        spark.range(1)
        .select(
            *(
                draws.sample_geometric(probability, 1, "id")
                for probability in (1.0, 0.0, 1e-300)
            )
        )
        .first()
    )
    assert tuple(edge_cases) == (0, 2**63 - 1, 2**63 - 1)


@pytest.mark.parametrize("usual_copies", [2, 64])
def test_sampled_duplicate_counts_follow_binomial_distribution(spark, usual_copies):
    sample_df = sample_log(
        replicate_rows(spark.range(10_000), 5), lit(False), 0.3, 1, usual_copies
    )
    histogram = Counter(Counter(collect_sorted_rows(sample_df)).values())
    assert max(histogram) == 5
    assert all(
        is_within_binomial_tolerance(
            histogram[k], 10_000, comb(5, k) * 0.3**k * 0.7 ** (5 - k)
        )
        for k in range(1, 6)
    )


@pytest.mark.usefixtures("as_if_large")
def test_counting_by_hash_yields_same_sample_as_counting_full_rows(spark):
    # Hashing skips nulls, so each odd row's hash collides with that of the previous row.
    rows = [
        (n // 2, None, n % 9 + 1) if n % 2 else (None, n // 2, n % 7 + 1)
        for n in range(600)
    ]
    log_df = create_local_df(
        spark, [*rows, (None, None, 45_000)], "count int, row int, copies int"
    )
    log_df = replicate_rows(log_df, col("copies"))
    always_keep = col("row") % 10 == 0
    baseline = collect_sorted_rows(
        sample_log(log_df, always_keep, 0.1, 1, usual_copies=10**9)
    )
    assert (
        collect_sorted_rows(
            sample_log(log_df.repartition(5), always_keep, 0.1, 1, usual_copies=4)
        )
        == baseline
    )
    assert [
        row for row in baseline if row[1] is not None and row[1] % 10 == 0
    ] == collect_sorted_rows(log_df.filter(always_keep))
    assert Counter(baseline) <= Counter(
        collect_sorted_rows(log_df)
    ) and is_within_binomial_tolerance(baseline.count((None, None)), 45_000, 0.1)
    assert collect_sorted_rows(sample_log(log_df, always_keep, 0.1, 2)) != baseline


def test_low_sampling_rate_scans_log_once_and_shuffles_little_data(
    spark, written_plans
):
    log_df = spark.range(50_000).select(
        "id", sha2(col("id").cast("string"), 512).alias("text")
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert is_within_binomial_tolerance(
        len(collect_sorted_rows(sample_log(log_df, lit(False), 0.0005, 1))),
        50_000,
        0.0005,
    )
    assert (
        len(written_plans) == 1
        and 0 < get_shuffle_write_bytes(spark) - bytes_before < 50_000 * 25
    )


def test_empty_log_returns_empty_sample(spark):
    sample_df = sample_log(spark.range(0), lit(False), 0.5, 1)
    assert sample_df.columns == ["id"] and sample_df.isEmpty()
