"""Second-order gradient boosting as a series of Spark jobs, one per level of each tree.

Rows are shuffled once into cached blocks that also store their margins. For each level, every task sums gradients
and Hessians over its blocks. Spark merges these histograms per feature and searches them for splits, so only the best
splits reach the driver. Small histograms (a few hundred cells, near the root) are collected directly instead. Every few
rounds the margins are updated and checkpointed to shared storage, so losing an executor only costs one read of its
blocks, and the new trees are saved so that an interrupted fit can resume.

Rows are prepared with DataFrames, but the blocks are an RDD, as in Spark MLlib: a fit makes thousands of short passes
over the same arrays, and planning a query for each would take longer than the pass itself.
"""

import hashlib
import json
import logging
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched, chain
from queue import SimpleQueue
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from clickmill.learning.blocks import TreeLevel, Passes, ModelSplit
from clickmill.learning.histograms import (
    Bins,
    Histogram,
    best_split_per_node,
    apply_splits,
    merged_by_key,
    prune_candidate_bins,
)
from clickmill.learning.settings import Boosting
from clickmill.learning.trees import NODE_DTYPE, trees_from_lists
from clickmill.operators.ordering import add_running_totals
from clickmill.session import run_concurrently, broadcast_with_code
from clickmill.sources import storage

log = logging.getLogger(__name__)

# Fallback ROC AUC when the evaluation rows or the training rows are missing a class.
BASELINE_AUC = 0.5

# Maximum number of upstream tasks that feed one merge task.
_FAN_IN = 64

# A fit uses one more idle core for every this many values sampled in a pass.
_VALUES_WORTH_A_TASK = 1_000_000

# Maximum number of trials that share a job and its scan of the blocks. Each task holds all of their histograms.
_TRIALS_PER_JOB = 5

# If no task can exceed this many cells (about 20 kB), histograms are merged on the driver to avoid a shuffle stage.
_CELLS_WITHOUT_A_SHUFFLE = 800

BestRoundCallback = Callable[[int], None] | None


class BoostingResult(NamedTuple):
    """Fitted ``trees[round][trial]``, with the exact ROC AUC of each evaluation part in ``areas[round][trial]``."""

    trees: list[list[np.ndarray]]
    areas: list[list[list[float]]]

    @property
    def watched(self) -> list[float]:
        """Early-stopping metric per round: the AUC of the first evaluation part, averaged over trials."""
        return [
            fmean(trial_aucs[0] for trial_aucs in round_aucs)
            for round_aucs in self.areas
        ]


def sparse_columns(rows: DataFrame, settings: Boosting) -> list[Column]:
    """Return ``slot_cnt``, ``slots`` and ``slot_values``, taken from those columns or the dense ``features`` array."""
    if "slots" in rows.columns and (
        settings.absent_is_missing or "features" not in rows.columns
    ):
        slot_cnt, slots, values = map(col, ("slot_cnt", "slots", "slot_values"))
    else:
        slot_cnt = array_size("features")
        values = col("features")
        slots = F.slice(sequence(lit(0), slot_cnt), 1, slot_cnt)
    slots = slots.cast("array<int>")
    values = values.cast("array<double>")
    return [
        slot_cnt.alias("slot_cnt"),
        slots.alias("slots"),
        values.alias("slot_values"),
    ]


def best_round(aucs: Sequence[float]) -> int:
    """Return the earliest round (1-based) with the highest AUC."""
    return aucs.index(max(aucs)) + 1


def truncate_at_early_stop(values: Sequence[float], patience: int) -> Sequence[float]:
    """Return the values up to and including the point where ``patience`` steps have passed without improvement."""
    best_idx = 0
    for idx, value in enumerate(values):
        if value > values[best_idx]:
            best_idx = idx
        elif idx - best_idx >= patience:
            return values[: idx + 1]
    return values


def fit_boosted_trees(
    rows: DataFrame,
    id_col: str,
    trials: Sequence[ModelSplit],
    part: Column | int = 0,
    progress: str | None = None,
    *,
    on_best: BestRoundCallback = None,
    goals: Iterable[int] | None = None,
) -> BoostingResult:
    """Fit all trials concurrently on one copy of the rows. The input is read three times, so materialize it first.

    ``part`` assigns each row a small integer that trials use to select their rows. Rows whose ``label`` is not 0 or 1
    are ignored. The first trial's settings control binning, block layout, row sampling and the number of rounds. With
    ``patience`` set, the fit stops that many rounds after the best ``watched`` AUC.

    Completed rounds are saved under ``progress``, keyed by a fingerprint of the rows and settings. A later call resumes
    from them and produces the same trees as an uninterrupted fit.

    ``on_best`` is called with the best round so far during training, and with the overall best at the end. If ``goals``
    is given, the fit trains up to each target round as it arrives and stops at the last one. ``run_search_and_fit``
    connects the two.
    """
    spark = rows.sparkSession
    settings = trials[0].settings
    training_data = _TrainingData(rows, id_col, trials, lit(part))
    folder = progress and f"{progress}/{training_data.fingerprint}"
    result = _load_saved_rounds(spark, folder) if folder else BoostingResult([], [])

    with storage.rolling_checkpoints(spark) as checkpoint:
        grower, pending_trees, last = None, result.trees[:], 0
        for target_round in [settings.max_rounds] if goals is None else goals:
            while (first := len(result.trees) + 1) <= (
                last := min(target_round, _stopping_round(result, settings))
            ):
                if on_best and result.trees:
                    on_best(best_round(result.watched))
                grower = grower or _TreeGrower(training_data, trials)
                grower.blocks = checkpoint(grower.advanced(pending_trees))
                pending_trees = grower.grow(
                    range(first, min(first + settings.checkpoint_rounds, last + 1))
                )
                aucs = grower.measure(pending_trees)
                if folder:
                    payload = [
                        [[tree.tolist() for tree in trees] for trees in pending_trees],
                        aucs,
                    ]
                    storage.write_text_chunks(
                        spark, f"{folder}/{first:06}.json", [json.dumps(payload)]
                    )
                result = BoostingResult(
                    result.trees + pending_trees, result.areas + aucs
                )
                log.info(
                    "boosted to round %d, with the areas %s",
                    len(result.trees),
                    aucs[-1],
                )
    result = BoostingResult(result.trees[:last], result.areas[:last])
    if on_best:
        on_best(best_round(result.watched))
    return result


def run_search_and_fit[Found, Fitted](
    spark: SparkSession,
    search: Callable[[BestRoundCallback], Found],
    fit: Callable[[Iterable[int]], Fitted],
) -> tuple[Found, Fitted]:
    """Run a search for the best round concurrently with a fit of that many rounds, and return both results.

    The best round never decreases, so the fit can follow each update immediately without overshooting.
    """
    best_round_queue = SimpleQueue()

    def run_search() -> Found:
        try:
            return search(best_round_queue.put)
        finally:
            best_round_queue.put(None)

    return tuple(
        run_concurrently(
            spark, [run_search, partial(fit, iter(best_round_queue.get, None))]
        )
    )


def task_count(
    block_cnt: int, value_cnt: int, core_cnt: int, settings: Boosting
) -> int:
    """Return enough tasks to keep each within ``task_blocks`` blocks, plus more if idle cores are worth using."""
    if not block_cnt:
        return 0
    min_tasks = math.ceil(block_cnt / settings.task_blocks)
    useful_tasks = math.ceil(value_cnt * settings.row_sampling / _VALUES_WORTH_A_TASK)
    target_tasks = max(
        min_tasks, min(useful_tasks, math.ceil(min_tasks / core_cnt) * core_cnt)
    )
    # A pass takes as long as its largest task, so use the fewest tasks that keep the same maximum size.
    return math.ceil(block_cnt / math.ceil(block_cnt / target_tasks))


def _stopping_round(result: BoostingResult, settings: Boosting) -> int:
    """Return the round at which the fit stops, unless a future round improves on the best AUC."""
    if not settings.patience:
        return settings.max_rounds
    best = best_round(
        truncate_at_early_stop(result.watched or [BASELINE_AUC], settings.patience)
    )
    return min(best + settings.patience, settings.max_rounds)


def _load_saved_rounds(spark: SparkSession, folder: str) -> BoostingResult:
    result = BoostingResult([], [])
    try:
        while payload := storage.read_json_document(
            spark, f"{folder}/{len(result.trees) + 1:06}.json"
        ):
            result = BoostingResult(
                result.trees + list(map(trees_from_lists, payload[0])),
                result.areas + payload[1],
            )
    except json.JSONDecodeError:
        log.warning(
            "the rounds after %d were only partly saved, and are fitted anew",
            len(result.trees),
        )
    return result


class _TrainingData:
    """Input rows and size statistics. Evaluation-only rows do not affect bins, training blocks or fixed-point units."""

    def __init__(
        self, rows: DataFrame, id_col: str, trials: Sequence[ModelSplit], part: Column
    ):
        self.spark = rows.sparkSession
        self._settings = settings = trials[0].settings
        self._rows = rows.filter(col("label").isin(0, 1)).select(
            xxhash64(lit(settings.seed), id_col).alias("key"),
            col("label").cast("tinyint"),
            part.cast("smallint").alias("part"),
            part.isin([part_no for trial in trials for part_no in trial.fitted]).alias(
                "is_fitted"
            ),
            *sparse_columns(rows, settings),
        )
        row_size = 1 + zeroifnull(array_size("slots"))
        is_fitted = col("is_fitted")
        stats = self._rows.agg(
            count_if(is_fitted),
            zeroifnull(F.max("slot_cnt")),
            *(
                zeroifnull(F.sum(when(condition, row_size)))
                for condition in (is_fitted, ~is_fitted)
            ),
            F.sum(xxhash64("*").cast("decimal(20, 0)")),
        ).first()
        row_cnt, self.width, *sizes, _ = stats
        self._fitted_blocks, self._other_blocks = (
            math.ceil(size / settings.block_values) for size in sizes
        )
        block_cnt = self._fitted_blocks + self._other_blocks
        core_cnt = self.spark.sparkContext.defaultParallelism
        self.task_cnt = task_count(block_cnt, sizes[0], core_cnt, settings)

        # Gradient sums are bounded by the total row weight, which fits in 60 bits at this fixed-point unit.
        max_weight = max(1, *(trial.settings.positive_weight for trial in trials))
        self.unit = 2.0 ** (math.ceil(math.log2(max_weight * (row_cnt + 1))) - 60)

        # Run length and work partitioning do not affect the trees, so normalize those settings in the fingerprint.
        overrides = {
            "max_rounds": 1,
            "patience": 0,
            "task_blocks": 1,
            "checkpoint_rounds": 1,
        }
        inputs = [
            tuple(stats),
            *(
                trial._replace(settings=replace(trial.settings, **overrides))
                for trial in trials
            ),
        ]
        self.fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()[:24]

    def bins(self) -> Bins:
        """Compute up to ``max_bins`` quantile bins per feature from its distinct training values."""
        values = self._rows.filter("is_fitted").select(
            inline(arrays_zip("slots", "slot_values"))
        )
        values = (
            values.toDF("slot", "value").dropna().distinct().withColumn("one", lit(1))
        )
        with storage.scratch_scope():
            ranked_df = add_running_totals(values, ["slot"], ["value"], {"rank": "one"})
            bin_no = expr(
                f"(rank - 1) * {self._settings.max_bins} DIV total_rank"
            ).alias("bin")
            bin_stats = ranked_df.groupBy("slot", bin_no).agg(
                F.min("value").alias("low"), count("*").alias("size")
            )
            bin_stats = bin_stats.toArrow().sort_by(
                [("slot", "ascending"), ("bin", "ascending")]
            )
        slots, lower_bounds, sizes = (
            bin_stats[name].to_numpy() for name in ("slot", "low", "size")
        )
        return Bins(
            np.append(-1, slots), np.append(0.0, lower_bounds), np.append(1, sizes) > 1
        )

    def blocks(self, get_passes: Callable[[], Passes]) -> RDD:
        def pack_block(rows: pa.Table) -> pa.Table:
            return pa.table({"block": [pickle.dumps(get_passes().pack(rows))]})

        eval_block_no = self._fitted_blocks + pmod("key", max(self._other_blocks, 1))
        block_no = when(
            col("is_fitted"), pmod("key", max(self._fitted_blocks, 1))
        ).otherwise(eval_block_no)
        df = self._rows.withColumn("number", block_no.cast("int")).repartitionById(
            max(self.task_cnt, 1), "number"
        )
        return (
            df.groupBy("number")
            .applyInArrow(pack_block, "block binary")
            .rdd.map(lambda row: pickle.loads(row.block))
        )


class _TreeGrower:
    """Runs the Spark jobs over the blocks. Task code is broadcast once, so each job ships little besides its trees."""

    def __init__(self, training_data: _TrainingData, trials: Sequence[ModelSplit]):
        self._spark = training_data.spark
        self._task_cnt = training_data.task_cnt
        self._trials = trials
        passes = Passes(
            trials,
            training_data.bins(),
            training_data.width,
            training_data.unit,
            training_data.task_cnt,
        )
        self._own_passes, self._passes = passes, broadcast_with_code(
            self._spark, passes
        )
        self.blocks = training_data.blocks(self._passes)

    def advanced(self, rounds: list[list[np.ndarray]]) -> RDD:
        """Return the blocks with their margins updated by the trees from the given rounds."""
        get_passes = self._passes
        return self.blocks.map(lambda block: get_passes().advance(block, rounds))

    def grow(self, round_nos: range) -> list[list[np.ndarray]]:
        """Grow one tree per trial for each of the given rounds."""
        # When cores would otherwise sit idle, spread the trials over separate jobs that can run concurrently.
        parallel_jobs = max(
            self._spark.sparkContext.defaultParallelism // max(self._task_cnt, 1), 1
        )
        batch_size = min(math.ceil(len(self._trials) / parallel_jobs), _TRIALS_PER_JOB)
        fits = [
            partial(self._grow_team, batch, round_nos)
            for batch in batched(range(len(self._trials)), batch_size)
        ]
        return list(
            map(
                list,
                zip(
                    *chain.from_iterable(run_concurrently(self._spark, fits, len(fits)))
                ),
            )
        )

    def measure(self, rounds: list[list[np.ndarray]]) -> list[list[list[float]]]:
        """Compute the AUC of each trial's evaluation parts after each of the given rounds."""
        aucs = [
            [[BASELINE_AUC] * len(trial.measured) for trial in self._trials]
            for _ in rounds
        ]
        if not (self._task_cnt and any(aucs[0])):
            return aucs
        rank_stats = self._run(
            lambda passes, blocks: passes.margin_histograms(blocks, rounds),
            lambda passes, key, histogram: (key, passes.ranking(histogram)),
            self._task_cnt,
        )
        totals = defaultdict(lambda: (0.0, 0, 0))
        for key, (u_stat, pos_cnt, neg_cnt) in sorted(rank_stats):
            cum_u_stat, cum_pos, cum_neg = totals[key[:-1]]
            totals[key[:-1]] = (
                cum_u_stat + u_stat + pos_cnt * cum_neg,
                cum_pos + pos_cnt,
                cum_neg + neg_cnt,
            )
        for (round_idx, trial_no, part_no), (
            u_stat,
            pos_cnt,
            neg_cnt,
        ) in totals.items():
            if pos_cnt and neg_cnt:
                aucs[round_idx][trial_no][part_no] = u_stat / (pos_cnt * neg_cnt)
        return aucs

    def _grow_team(
        self, trial_nos: Sequence[int], round_nos: range
    ) -> list[list[np.ndarray]]:
        """Grow the next trees for a batch of trials that share the jobs for each level."""
        settings = [trial.settings for trial in self._trials]
        new_trees = {trial_no: [] for trial_no in trial_nos}
        for round_no in round_nos:
            trees = {trial_no: np.zeros(1, NODE_DTYPE) for trial_no in trial_nos}
            for depth in range(
                max(trial_settings.max_depth for trial_settings in settings)
            ):
                levels = [
                    TreeLevel(trial_no, round_no, new_trees[trial_no], tree)
                    for trial_no, tree in trees.items()
                    if tree["depth"][-1] == depth < settings[trial_no].max_depth
                ]
                if not (levels and self._task_cnt):
                    break
                for level, splits in zip(levels, self._best_cuts(levels)):
                    trees[level.trial_no] = apply_splits(
                        level.tree, splits, settings[level.trial_no]
                    )
            for trial_no, tree in trees.items():
                new_trees[trial_no].append(tree)
        return list(new_trees.values())

    def _best_cuts(self, levels: list[TreeLevel]) -> list[np.ndarray]:
        """Find the best split per node for each level. Each level belongs to a different trial."""
        level_tuples = list(map(tuple, levels))
        results_by_trial = defaultdict(list)
        shard_trials = [
            level.trial_no
            for level in levels
            for _ in range(self._own_passes.share_count(level))
        ]

        # Quote the annotation, or the class's code would be serialized with every job.
        def build_histograms(
            passes: "Passes", blocks: Iterable[tuple]
        ) -> Iterator[tuple]:
            blocks = list(blocks) if len(level_tuples) > 1 else blocks
            shards = (
                histogram
                for level in level_tuples
                for _, histogram in passes.bin_histograms(blocks, level)
            )
            return (
                ((shard_no,), histogram) for shard_no, histogram in enumerate(shards)
            )

        def find_splits(
            passes: "Passes", key: tuple[int], histogram: Histogram
        ) -> tuple:
            return shard_trials[key[0]], passes.cuts_between_bins(
                histogram, shard_trials[key[0]]
            )

        merge_on_driver = (
            sum(map(self._own_passes.cell_count, levels)) <= _CELLS_WITHOUT_A_SHUFFLE
        )
        for trial_no, shard_result in self._run(
            build_histograms, find_splits, len(shard_trials), merge_on_driver
        ):
            results_by_trial[trial_no].append(shard_result)
        return [
            self._settled(tuple(level), results_by_trial[level.trial_no])
            for level in levels
        ]

    def _settled(
        self, level: tuple, shard_results: list[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Pick each node's best split from the shards' bin-boundary splits and an exact search of candidate bins."""
        trial_no, (splits, candidates) = TreeLevel(*level).trial_no, map(
            np.concatenate, zip(*shard_results)
        )
        splits = best_split_per_node(splits)
        if not len(candidates := prune_candidate_bins(candidates, splits)):
            return splits
        # A feature's values are spread evenly over its bins, so a merge task gets about as many as a task has rows.
        shard_cnt = min(
            math.ceil(
                self._task_cnt * len(candidates) / self._trials[0].settings.max_bins
            ),
            self._task_cnt,
        )
        refined_splits = self._run(
            lambda passes, blocks: passes.value_histograms(
                blocks, level, candidates["cell"], shard_cnt
            ),
            lambda passes, _, histogram: passes.cuts_inside_bins(
                histogram, trial_no, candidates
            ),
            shard_cnt,
        )
        return best_split_per_node(np.concatenate([splits, *refined_splits]))

    def _run(
        self,
        build_histograms: Callable[
            [Passes, Iterable[tuple]], Iterable[tuple[tuple[int, ...], Histogram]]
        ],
        finalize: Callable[[Passes, tuple[int, ...], Histogram], object],
        reducer_cnt: int,
        merge_on_driver: bool = False,
    ) -> list:
        """Run one job: build a histogram per key in each task, tree-reduce them by key, and finalize each total."""
        get_passes = self._passes

        def map_partition(task_no: int, blocks: Iterable[tuple]) -> Iterator[tuple]:
            return (
                ((*key, task_no), histogram)
                for key, histogram in build_histograms(get_passes(), blocks)
            )

        partials, partials_per_key = (
            self.blocks.mapPartitionsWithIndex(map_partition),
            self._task_cnt,
        )
        while partials_per_key > (_FAN_IN if merge_on_driver else 1):
            partials_per_key = math.ceil(partials_per_key / _FAN_IN)
            rekeyed = partials.map(
                lambda kv: ((*kv[0][:-1], kv[0][-1] // _FAN_IN), kv[1])
            )
            partials = rekeyed.partitionBy(
                min(reducer_cnt * partials_per_key, self._task_cnt), sum
            ).mapPartitions(merged_by_key)
        if partials_per_key > 1:
            totals = merged_by_key(
                (key[:-1], histogram) for key, histogram in partials.collect()
            )
            return [finalize(self._own_passes, *total) for total in totals]
        return partials.map(
            lambda kv: finalize(get_passes(), kv[0][:-1], kv[1])
        ).collect()
