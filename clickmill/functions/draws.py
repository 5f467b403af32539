"""Deterministic pseudo-random column expressions.

Each value is a hash of a seed and the row's key columns. Unlike ``rand``, it does not depend on partitioning
or row order, so reruns and task retries after executor loss produce the same results.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, log1p, pmod, shiftrightunsigned, xxhash64

Seed = int | str

_MANTISSA_BITS = 53
_MAX_BIGINT = (1 << 63) - 1


def uniform(seed: Seed, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def below(upper_bound: Column | int, seed: Seed, *key_cols: Column | str) -> Column:
    """Return a pseudo-random bigint in [0, ``upper_bound``)."""
    return pmod(xxhash64(lit(seed), *key_cols), lit(upper_bound))


def sample_geometric(probability: float, seed: Seed, *key_cols: Column | str) -> Column:
    """Sample the number of failures before the first success. Return the maximum bigint if success is impossible."""
    if not 0 < probability < 1:
        return lit(0 if probability >= 1 else _MAX_BIGINT).cast("bigint")
    return floor(log1p(-uniform(seed, *key_cols)) / math.log1p(-probability))
