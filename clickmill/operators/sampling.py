"""Deterministic sampling, splitting and shuffling of labelled rows.

Conversions are rare, so every sampler keeps all positives and downsamples only the negatives. ``id_col`` names
a column that uniquely identifies each row; the random draws depend only on that column and the seed.
"""

import math
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, lit, when

from clickmill.functions import draws
from clickmill.operators.ordering import add_row_numbers
from clickmill.sources.tables import create_local_df

NEGATIVES_PER_POSITIVE = 50
TEST_FRACTION = 0.1
NUM_FOLDS = 5

# Seeds for negative downsampling, the holdout split and the training shuffle.
CAP_SEED = 1
SPLIT_SEED = 7
ORDER_SEED = 221


class ClassCounts(NamedTuple):
    """Row counts for label 1 (positives) and label 0 (negatives)."""

    positives: int
    negatives: int


def _class_count_exprs() -> list[Column]:
    return [count_if(col("label") == 1), count_if(col("label") == 0)]


def count_classes(df: DataFrame) -> ClassCounts:
    """Count the positive and negative rows."""
    return ClassCounts(*df.agg(*_class_count_exprs()).first())


def count_classes_by_day(df: DataFrame) -> dict[date, ClassCounts]:
    """Count the positive and negative rows per day, in ascending date order."""
    daily_counts = df.groupBy("ymd").agg(*_class_count_exprs()).collect()
    return {
        day: ClassCounts(positives, negatives)
        for day, positives, negatives in sorted(daily_counts)
    }


def _downsample(
    df: DataFrame, random_value: Column, sample_rates: Mapping[date, float]
) -> DataFrame:
    rates_df = create_local_df(
        df.sparkSession, sample_rates.items(), "ymd date, _chance double"
    )
    sampled_df = df.join(broadcast(rates_df), "ymd").filter(
        (col("label") == 1) | (random_value < col("_chance"))
    )
    return sampled_df.select(df.columns)


def downsample_negatives(
    df: DataFrame,
    id_col: str,
    negative_ratio: int = NEGATIVES_PER_POSITIVE,
    seed: int = CAP_SEED,
) -> DataFrame:
    """Keep each day's positives and about ``negative_ratio`` times as many negatives, without a shuffle."""
    sample_rates = {
        day: negative_ratio * counts.positives / max(counts.negatives, 1)
        for day, counts in count_classes_by_day(df).items()
    }
    return _downsample(df, draws.uniform(seed, id_col), sample_rates)


def cap_negatives(
    df: DataFrame,
    id_col: str,
    negative_ratio: int = NEGATIVES_PER_POSITIVE,
    seed: int = CAP_SEED,
    daily_counts: Mapping[date, ClassCounts] | None = None,
) -> DataFrame:
    """Keep each day's P positives and exactly min(N, ``negative_ratio`` * P) of its N negatives.

    The negatives with the lowest random values are kept. As in Meng's scalable simple random sampling (2013),
    only a candidate set slightly larger than the quota is sorted; the probability that it is too small is below
    e^-50. Pass ``daily_counts`` to reuse an existing ``count_classes_by_day`` result.
    """
    daily_counts = count_classes_by_day(df) if daily_counts is None else daily_counts
    quotas = {
        day: negative_ratio * p
        for day, (p, n) in daily_counts.items()
        if n > negative_ratio * p
    }
    if not quotas:
        return df

    random_value = draws.uniform(seed, id_col)
    needs_sampling = (col("label") == 0) & col("ymd").isin(list(quotas))
    sample_rates = {
        day: (quota + 10 * math.sqrt(quota) + 100) / daily_counts[day].negatives
        for day, quota in quotas.items()
    }
    candidates_df = _downsample(df.filter(needs_sampling), random_value, sample_rates)
    ranked_df = add_row_numbers(
        candidates_df, [random_value, id_col], "_place", within=["ymd"]
    ).rows
    quotas_df = create_local_df(
        df.sparkSession, quotas.items(), "ymd date, _quota bigint"
    )
    sampled_df = ranked_df.join(broadcast(quotas_df), "ymd").filter(
        col("_place") < col("_quota")
    )
    return df.filter(~needs_sampling).unionByName(sampled_df.select(df.columns))


def assign_random_split(
    df: DataFrame,
    id_col: str,
    test_share: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``data_set``: 'test' with probability ``test_share``, otherwise 'train'."""
    is_test = draws.uniform(seed, id_col) < test_share
    return df.withColumn("data_set", when(is_test, "test").otherwise("train"))


def assign_split_by_day(df: DataFrame, test_day: date) -> DataFrame:
    """Add ``data_set``: 'test' on ``test_day``, otherwise 'train'."""
    return df.withColumn(
        "data_set", when(col("ymd") == test_day, "test").otherwise("train")
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split, 'train' or 'test'."""
    return df.filter(col("data_set") == split)


def assign_random_folds(
    df: DataFrame, id_col: str, num_folds: int = NUM_FOLDS, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``fold``, assigned uniformly at random for train rows and null for test rows."""
    fold = draws.below(num_folds, seed, lit("fold"), id_col).cast("int")
    return df.withColumn("fold", when(col("data_set") == "train", fold))


def assign_stratified_folds(
    df: DataFrame, id_col: str, num_folds: int = NUM_FOLDS, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``fold`` round-robin in random order, so each label's count differs by at most 1 between folds."""
    order_by = [draws.uniform(seed, lit("fold"), id_col), id_col]
    numbered_df = add_row_numbers(df, order_by, "fold", within=["label"]).rows
    return numbered_df.withColumn("fold", (col("fold") % num_folds).cast("int"))


def shuffle(df: DataFrame, id_col: str, seed: int = ORDER_SEED) -> DataFrame:
    """Add ``place``, a random permutation of 0 to n-1."""
    return add_row_numbers(df, [draws.uniform(seed, id_col), id_col], "place").rows
