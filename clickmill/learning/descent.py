"""Distributed gradient descent using iterative parameter mixing (McDonald, Hall and Mann, 2010).

Each epoch is one Spark job. Every shard starts from the same weights and runs mini-batch updates, then Spark averages
the shards' weights, weighted by row count. Shards are defined independently of tasks, so the task count does not
affect the result. Only weights are exchanged, and a failed task can be retried on its own.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from clickmill.functions import draws
from clickmill.learning.kernels import Adam, Weights
from clickmill.operators.joins import shuffle_partitions

log = logging.getLogger(__name__)

Objective = Callable[
    [Weights, np.ndarray, np.random.Generator], tuple[float | np.ndarray, Weights]
]


@dataclass(frozen=True)
class DescentConfig:
    """Gradient descent hyperparameters.

    If ``patience`` is set, training stops after that many epochs without a relative improvement above ``tolerance``.
    Rows are hashed into shards of about ``shard_rows`` rows, which determines the number of steps between averagings.
    """

    epochs: int = 25
    batch_size: int = 50
    learning_rate: float = 0.002
    tolerance: float = 0.002
    patience: int = 2
    shard_rows: int = 2_500
    seed: int = 0


class EpochStats(NamedTuple):
    """An epoch's 1-based number, its training row count and the mean of each loss term."""

    number: int
    row_cnt: int
    terms: list[float]


class FitResult(NamedTuple):
    """The final weights and the mean loss of each epoch."""

    weights: Weights
    losses: list[float]


def minimize(
    rows: DataFrame,
    example_col: Column,
    objective: Objective,
    weights: Weights,
    settings: DescentConfig,
    on_epoch: Callable[[EpochStats], None] | None = None,
) -> FitResult:
    """Minimize an objective starting from the given weights. ``example_col`` encodes a row as one array of doubles.

    The non-array columns of ``rows`` form the row key, which determines each row's shard and sort order. Array columns
    are excluded because their low-order bits can depend on the order in which statistics were summed.
    """
    row_cnt = rows.count()
    if not row_cnt:
        return FitResult(weights, [])
    shard_cnt = math.ceil(row_cnt / settings.shard_rows)
    key_cols = [name for name, dtype in rows.dtypes if not dtype.startswith("array")]
    examples_df = rows.select(
        draws.uniform(settings.seed, *key_cols).alias("draw"),
        example_col.alias("example"),
    )
    examples_df = examples_df.withColumn("shard", floor(col("draw") * shard_cnt))
    examples_df = examples_df.repartition(
        min(shard_cnt, shuffle_partitions(rows.sparkSession)), "shard"
    ).persist()

    losses, stalled_epochs = [], 0
    try:
        while (
            len(losses) < settings.epochs
            and not 0 < settings.patience <= stalled_epochs
        ):
            epoch_stats, weights = _run_epoch(
                examples_df, objective, weights, settings, len(losses)
            )
            loss = sum(epoch_stats.terms)
            stalled_epochs = (
                stalled_epochs + 1
                if losses
                and min(losses) - loss <= abs(min(losses)) * settings.tolerance
                else 0
            )
            losses.append(loss)
            log.info("epoch %d: loss %.5f", len(losses), loss)
            if on_epoch:
                on_epoch(epoch_stats)
    finally:
        examples_df.unpersist()
    return FitResult(weights, losses)


def _run_epoch(
    examples_df: DataFrame,
    objective: Objective,
    weights: Weights,
    settings: DescentConfig,
    epoch: int,
) -> tuple[EpochStats, Weights]:
    batch_size = settings.batch_size
    learning_rate = settings.learning_rate
    seed = settings.seed

    def train_shard(shard: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed, epoch, shard["shard"][0].as_py()])
        optimizer, loss_sum, row_cnt = Adam(weights, learning_rate), 0.0, shard.num_rows
        matrix = (
            shard.sort_by("draw")["example"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(row_cnt, -1)
        )
        for batch in np.array_split(
            rng.permutation(matrix), math.ceil(row_cnt / batch_size)
        ):
            loss, gradients = objective(optimizer.weights, batch, rng)
            optimizer.step(gradients)
            loss_sum += loss * len(batch)
        values = np.concatenate(
            [np.ravel(array) for array in (*optimizer.weights, loss_sum / row_cnt)]
        )
        return pa.table(
            {
                "place": np.arange(len(values)),
                "value": values,
                "row_cnt": np.full(len(values), row_cnt),
            }
        )

    weighted_sums_df = (
        examples_df.groupBy("shard")
        .applyInArrow(train_shard, "place bigint, value double, row_cnt bigint")
        .groupBy("place")
        .agg(
            F.sum(col("value") * col("row_cnt")).alias("value"),
            F.sum("row_cnt").alias("row_cnt"),
        )
    )
    _, sums, row_cnts = (
        column.to_numpy()
        for column in weighted_sums_df.toArrow().sort_by("place").columns
    )
    *flat_weights, loss_terms = np.split(
        sums / row_cnts, np.cumsum([array.size for array in weights])
    )
    averaged_weights = [
        flat.reshape(array.shape) for flat, array in zip(flat_weights, weights)
    ]
    return (
        EpochStats(epoch + 1, int(row_cnts[0]), loss_terms.tolist()),
        averaged_weights,
    )
