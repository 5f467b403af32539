"""Row numbers, running totals and top-k for groups of any size.

A window function would sort an entire group in a single task. Instead, range partitioning splits the sorted rows
into evenly sized blocks. Each block is processed independently, and per-block summaries provide the offsets
between blocks.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from clickmill.functions import draws
from clickmill.sources.storage import materialize

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row offset in this many low bits, and the partition id above them.
_ROW_OFFSET_BITS = 33

# Number of buckets each group is split into for the first of the two top-k passes.
_TOP_K_BUCKETS = 64


class NumberedRows(NamedTuple):
    """Numbered rows, and row counts keyed by the tuple of group values. The key is ``()`` when ungrouped."""

    rows: DataFrame
    sizes: Counter


def _sort_into_blocks(df: DataFrame, order: SortOrder) -> DataFrame:
    # Materialize because range partition bounds are sampled, so recomputing could produce different blocks.
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_position", monotonically_increasing_id())
    )
    return sorted_df.withColumn(
        "_block", shiftright("_position", _ROW_OFFSET_BITS).cast("int")
    )


def add_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str, within: Sequence[str] = ()
) -> NumberedRows:
    """Add consecutive zero-based row numbers as the bigint ``output_col``. ``order`` must be a total order.

    Numbering restarts for each group of ``within``. This is intended for a few large groups, such as days or
    labels, because one summary row per block and group is collected to the driver.
    """
    blocks = _sort_into_blocks(df, [*within, *order])
    summary = blocks.groupBy("_block", *within).agg(
        F.min("_position").alias("_first"), count("*")
    )

    group_sizes, block_sizes = Counter(), Counter()
    for block, *group, _, size in sorted(
        summary.collect(), key=lambda row: row["_first"]
    ):
        group_sizes[tuple(group)] += size
        block_sizes[block] += size

    # The row number is the row's global index minus the index at which its group starts.
    block_starts = accumulate(
        (block_sizes[block] for block in range(max(block_sizes, default=0))), initial=0
    )
    block_offset = get(
        expr(f"array({', '.join(f'{start}L' for start in block_starts)})"), "_block"
    )
    indexed = blocks.withColumn(
        "_overall", block_offset + col("_position") % (1 << _ROW_OFFSET_BITS)
    )
    global_idx = col("_overall")
    group_starts = (
        when(global_idx >= start, start)
        for start in accumulate(group_sizes.values(), initial=0)
    )
    return NumberedRows(
        indexed.select(
            *df.columns,
            (global_idx - greatest(lit(0), *group_starts)).alias(output_col),
        ),
        group_sizes,
    )


def find_range_index(value: Column, range_starts: Sequence[int]) -> Column:
    """Binary-search the ascending ``range_starts`` for the index of the last entry that is at most ``value``."""
    bounds = from_json(lit(str(list(range_starts))), "array<bigint>")
    steps = lit([1 << bit for bit in range(len(range_starts).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(get(bounds, idx + step) <= value, idx + step).otherwise(
            idx
        ),
    )


def add_running_totals(
    df: DataFrame, within: Sequence[str], order: SortOrder, sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add running sums by ``order`` for each group of ``within``, including the current row.

    ``sum_cols`` maps each output column to the source column to sum. Each group's total is also added,
    as ``total_<output column>``.
    """
    blocks = _sort_into_blocks(df, [*within, *order])
    blocks = blocks.withColumn("_part", struct(*within, "_block"))
    block_sums = blocks.groupBy("_part").agg(
        *(F.sum(source).alias(name) for name, source in sum_cols.items())
    )

    group_window = Window.partitionBy(*(col("_part")[key] for key in within)).orderBy(
        "_part._block"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_sums.select(
        "_part",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in sum_cols
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in sum_cols),
    )

    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks.join(block_offsets, "_part").select(
        *df.columns,
        *(
            (col(f"_before_{name}") + F.sum(source).over(running_window)).alias(name)
            for name, source in sum_cols.items()
        ),
        *(f"total_{name}" for name in sum_cols),
    )


def get_top_k_per_group(
    df: DataFrame, within: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows per group. Rows are ranked in hash buckets first, so no task sorts a whole group."""
    bucket = draws.below(_TOP_K_BUCKETS, "heat", *df.columns)
    for partition_cols in ([*within, bucket], within):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        df = (
            df.withColumn("_place", row_number)
            .filter(col("_place") <= k)
            .drop("_place")
        )
    return df


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls first), using partial aggregation before the shuffle."""
    return _reduce_per_key(df, keys, order, F.min)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    return _reduce_per_key(df, keys, order, F.max)


def _reduce_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order, *value_cols)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")
