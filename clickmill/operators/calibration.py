"""Calibrate scores into probabilities that match observed rates, using isotonic regression (Zadrozny and Elkan, 2002).

A model's curve is a list of *pools*: score ranges from ``low`` to ``high`` whose rows share one rate. It is constant
within a pool, linearly interpolated between pools, and clamped at both ends. The fit uses no binning or sampling.
"""

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from clickmill.operators.evaluation import filter_valid_predictions
from clickmill.operators.joins import join_dimension
from clickmill.operators.ordering import add_row_numbers
from clickmill.sources.storage import frees_scratch, materialize

CURVE_SCHEMA = (
    "model_id string, low double, high double, positives bigint, row_cnt bigint"
)

# Number of distinct scores pooled per task, and the fan-in of each subsequent merge level.
SCORES_PER_TASK, _FAN_IN = 500_000, 64

# Number of score buckets for the range join between scores and curve segments.
_NUM_JOIN_BUCKETS = 1000


@frees_scratch
def fit_curves(scored: DataFrame, scores_per_task: int = SCORES_PER_TASK) -> DataFrame:
    """Fit an isotonic curve per ``model_id`` to the labels of the rows that pass ``filter_valid_predictions``.

    Pooling adjacent violators gives the same curve in any merge order, so tasks pool equal-sized ranges of the
    sorted scores and the results are merged in a tree reduction. Pool rates are distinct fractions, so n rows
    produce at most about n^(2/3) pools.
    """
    counts = (
        filter_valid_predictions(scored)
        .groupBy("model_id", "score")
        .agg(F.sum("label"), count("*"))
    )
    counts = counts.toDF("model_id", "low", "positives", "row_cnt").withColumn(
        "high", col("low")
    )
    pools, sizes = add_row_numbers(counts, ["model_id", "low"], "place")
    while True:
        grouped = pools.withColumn(
            "stretch", expr(f"place DIV {scores_per_task}")
        ).groupBy("model_id", "stretch")
        pools = grouped.applyInArrow(
            _pool_adjacent_violators, f"{CURVE_SCHEMA}, place bigint"
        )
        if scores_per_task >= sizes.total():
            return pools.drop("place")
        scores_per_task *= _FAN_IN


def calibrate(scored: DataFrame, curves: DataFrame) -> DataFrame:
    """Keep rows with a ``score`` in [0, 1] and add the ``calibrated`` probability, or null if the model has no curve.

    The range join uses quantile buckets with roughly equal numbers of pools, so each row is compared with only a few.
    """
    window = Window.partitionBy("model_id").orderBy("low")
    rate = col("positives") / col("row_cnt")
    segments = curves.select(
        "model_id",
        when(row_number().over(window) > 1, col("low")).otherwise(0.0).alias("_from"),
        col("high").alias("_flat_until"),
        lead("low", default=2.0).over(window).alias("_below"),
        rate.alias("_rate"),
        zeroifnull(lead(rate).over(window) - rate).alias("_rise"),
    )
    quantiles = curves.approxQuantile(
        "low",
        [i / _NUM_JOIN_BUCKETS for i in range(_NUM_JOIN_BUCKETS)],
        0.5 / _NUM_JOIN_BUCKETS,
    )
    splits = sorted({-1.0, 0.0, *quantiles, 2.0})

    range_bucketizer = Bucketizer(
        splitsArray=[splits] * 2,
        inputCols=["_from", "_below"],
        outputCols=["_first", "_last"],
    )
    buckets = explode(
        sequence(col("_first").cast("int"), col("_last").cast("int"))
    ).alias("_cell")
    bucketed_segments = materialize(
        range_bucketizer.transform(segments).select(*segments.columns, buckets)
    )
    score = col("score")
    bucketizer = Bucketizer(splits=splits, inputCol="_score", outputCol="_cell")
    df = bucketizer.transform(
        scored.filter(score.between(0.0, 1.0)).withColumn("_score", F.abs(score))
    )
    df = join_dimension(
        df.withColumn("_cell", col("_cell").cast("int")),
        bucketed_segments,
        ["model_id", "_cell"],
    )

    in_segment = col("_from").isNull() | (score >= col("_from")) & (
        score < col("_below")
    )
    fraction = greatest(score - col("_flat_until"), lit(0.0)) / (
        col("_below") - col("_flat_until")
    )
    return df.filter(in_segment).select(
        *scored.columns, (col("_rate") + col("_rise") * fraction).alias("calibrated")
    )


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge each pool with its predecessors until the rates are strictly increasing."""
    pools, stack = pools.sort_by("low"), []
    for start, (positives, row_cnt) in enumerate(
        zip(pools["positives"].to_pylist(), pools["row_cnt"].to_pylist())
    ):
        while stack and stack[-1][1] * row_cnt >= positives * stack[-1][2]:
            start, prev_positives, prev_row_cnt = stack.pop()
            positives = positives + prev_positives
            row_cnt = row_cnt + prev_row_cnt
        stack.append((start, positives, row_cnt))
    starts, positives, row_cnts = map(list, zip(*stack))
    highs = pools["high"].take([stop - 1 for stop in [*starts[1:], len(pools)]])
    start_values = {
        name: pools[name].take(starts) for name in ("model_id", "low", "place")
    }
    return pa.table(
        {**start_values, "high": highs, "positives": positives, "row_cnt": row_cnts}
    )
