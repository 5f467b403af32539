"""Column expressions that encode scalar values as model features."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    exp,
    floor,
    greatest,
    length,
    lit,
    when,
)

# Logistic curve parameters: the chart rank at which the score is roughly halved, and the ranks per logit.
RANK_MIDPOINT = 100
RANK_SCALE = 50

# Rank imputed for unranked apps in the wide model.
DEFAULT_RANK = 200


class FeatureRange(NamedTuple):
    """The minimum and maximum value of a feature."""

    low: float = 0.0
    high: float = 0.0

    @property
    def mid(self) -> float:
        return self.low / 2 + self.high / 2


def is_positive(value: Column) -> Column:
    """Return 1 if the value is greater than 0, else 0."""
    return (value > 0).cast("int")


def min_max_scale(value: Column, feature_range: FeatureRange) -> Column:
    """Scale the value linearly from ``feature_range`` to [-1, 1]. Return 0 if the range has zero width."""
    half_width = feature_range.high / 2 - feature_range.low / 2
    return (value - feature_range.mid) / half_width if half_width else lit(0.0)


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + exp(-value))


def rank_score(rank: Column) -> Column:
    """Convert a chart rank to a smooth score: 1 at rank 0, 0.57 at 100 and almost 0 at 500."""
    score_at_zero = 1 / (1 + math.exp(-RANK_MIDPOINT / RANK_SCALE))
    return sigmoid((RANK_MIDPOINT - rank.cast("double")) / RANK_SCALE) / score_at_zero


def inverse_rank(rank: Column) -> Column:
    """Return 1/rank, using ``DEFAULT_RANK`` for null or non-positive ranks."""
    return 1.0 / when(rank > 0, rank).otherwise(DEFAULT_RANK)


def one_hot(index: Column, size: Column | int) -> Column:
    """Return a one-hot array of length ``size``. ``index`` is zero-based and must be less than ``size``."""
    zero = lit(0)
    return concat(
        array_repeat(zero, index), array(lit(1)), array_repeat(zero, size - index - 1)
    )


def magnitude_bucket(value: Column) -> Column:
    """Bucketize a value by counting how many of the thresholds 5, 10, 50, 100, 500, ... it reaches.

    The bucket is derived from the digits of the integer part to avoid the rounding errors of a logarithm.
    """
    digits = floor(greatest(value, lit(0))).cast("string")
    return 2 * (length(digits) - 1) + (digits.substr(1, 1) >= "5").cast("int")
