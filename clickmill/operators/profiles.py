"""Column profiling: value frequencies, null counts and distinct counts."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from clickmill.functions.sketches import merge_group_key
from clickmill.functions.text import NULL_TEXT
from clickmill.operators.ordering import get_top_k_per_group
from clickmill.sources.tables import create_local_df

# Always included in a profile because they indicate a field's completeness.
MISSING_VALUES = ("", NULL_TEXT)

# 2^14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_REGISTER_BITS = 14


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``row_cnt`` and ``conv_cnt`` per ``field_name`` and ``field_value``, given string fields and ``label``."""
    return (
        df.unpivot("label", list(fields), "field_name", "field_value")
        .groupBy("field_name", "field_value")
        .agg(count("*").alias("row_cnt"), F.sum("label").alias("conv_cnt"))
    )


def get_frequent_values(counts_df: DataFrame, k: int) -> DataFrame:
    """Return each field's ``k`` most frequent values and its missing values from ``value_counts`` output."""
    top_k_df = get_top_k_per_group(
        counts_df, ["field_name"], [desc("row_cnt"), "field_value"], k
    )
    is_missing = col("field_value").isin(*MISSING_VALUES)
    return top_k_df.filter(~is_missing).unionByName(counts_df.filter(is_missing))


def count_distinct_values(counts_df: DataFrame, cap: int | None = None) -> DataFrame:
    """Return each field's ``distinct_cnt`` from ``value_counts`` output, capped at ``cap`` if given."""
    return counts_df.groupBy("field_name").agg(
        least(count("*"), lit(cap)).alias("distinct_cnt")
    )


def _build_partial_sketches(
    df: DataFrame, fields: Sequence[str], sketch_fn: Callable[[str], Column]
) -> GroupedData:
    """Build partial ``sketch`` and ``row_cnt`` aggregates for all fields in one pass, grouped by field for merging."""
    wide_df = df.groupBy(merge_group_key()).agg(
        count("*").alias("row_cnt"), *(sketch_fn(name).alias(name) for name in fields)
    )
    return wide_df.unpivot("row_cnt", list(fields), "field_name", "sketch").groupBy(
        "field_name"
    )


def _fill_missing_fields(counts_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the counts in ``fields`` order, filling in zeros if the source table was empty."""
    metric_cols = counts_df.columns[1:]
    zeros_df = create_local_df(
        counts_df.sparkSession,
        [[name, *[0] * len(metric_cols)] for name in fields],
        counts_df.schema,
    )
    filled_df = (
        counts_df.union(zeros_df)
        .groupBy("field_name")
        .agg(*(F.max(name).alias(name) for name in metric_cols))
    )
    return filled_df.orderBy(array_position(lit(list(fields)), col("field_name")))


def compute_capped_distinct_counts(
    df: DataFrame, fields: Sequence[str], cap: int
) -> DataFrame:
    """Return each field's exact distinct count, capped at ``cap``.

    A theta sketch retains every value's hash until it reaches capacity, so it is exact below that size. This
    avoids shuffling high-cardinality identifier fields.
    """
    lg_nom_entries = max(math.ceil(math.log2(cap)) + 1, 4)
    # Hash the values first: sketches ignore empty strings, which must be counted here.
    sketches = _build_partial_sketches(
        df, fields, lambda name: theta_sketch_agg(xxhash64(name), lg_nom_entries)
    )
    distinct_count = theta_sketch_estimate(theta_union_agg("sketch", lg_nom_entries))
    return _fill_missing_fields(
        sketches.agg(least(distinct_count, lit(cap)).alias("distinct_cnt")), fields
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's exact ``null_cnt`` and approximate ``distinct_cnt`` in one pass with fixed memory."""

    def build_sketch(name: str) -> Column:
        hll_sketch = hll_sketch_agg(
            when(isnotnull(name), xxhash64(name)), _REGISTER_BITS
        )
        return struct(
            count_if(isnull(name)).alias("nulls"), hll_sketch.alias("registers")
        )

    counts_df = _build_partial_sketches(df, df.columns, build_sketch).agg(
        F.sum("sketch.nulls").alias("null_cnt"),
        hll_sketch_estimate(hll_union_agg("sketch.registers")).alias("distinct_cnt"),
    )
    return _fill_missing_fields(counts_df, df.columns)


def estimate_frequent_values(
    df: DataFrame, fields: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return the non-null values of the given string fields that occur in at least ``min_support`` of the rows.

    Values below half of ``min_support`` are never returned; the cutoff is midway between the two bounds.
    A single pass builds one frequent-items sketch per field, sized so that the count error is at most
    ``min_support / 20`` of the rows.
    """
    k = math.ceil(2 / min_support)
    max_tracked = math.ceil(100 / min_support)
    sketches = _build_partial_sketches(
        df,
        fields,
        lambda name: expr(f"approx_top_k_accumulate(`{name}`, {max_tracked})"),
    )
    merged_df = sketches.agg(
        F.sum("row_cnt").alias("total"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
        ).alias("items"),
    )
    items_df = merged_df.select(
        "field_name", "total", inline("items").alias("field_value", "row_cnt")
    )
    is_frequent = col("field_value").isNotNull() & (
        col("row_cnt") >= 0.75 * min_support * col("total")
    )
    return items_df.filter(is_frequent).drop("total")
