"""Tests for how training is partitioned: block layout and the number of tasks, jobs and histogram shards."""

from dataclasses import replace
from threading import Event

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, SparkContext
from pyspark.sql.functions import col

from clickmill.learning import columns, newton
from clickmill.learning.blocks import ColumnBlock, TreeLevel, Passes, ModelSplit
from clickmill.learning.boosting import ConversionModel
from clickmill.learning.histograms import Bins, merge_histograms
from clickmill.learning.settings import Boosting
from clickmill.learning.trees import NODE_DTYPE
from clickmill.operators.encoding import WIDTH
from tests.test_boosting import examples

NO_ROW_SAMPLING_SETTINGS = Boosting(max_depth=2, row_sampling=1.0).with_rounds(2)


def make_packed_block(
    matrix: np.ndarray, trial: ModelSplit, bin_cnt: int = 4, task_cnt: int = 1
) -> tuple[Passes, tuple]:
    """Pack ``matrix`` into a block with alternating labels and integer bin edges. NaN marks a missing value."""
    row_cnt, feature_cnt = matrix.shape
    slots = np.arange(feature_cnt).repeat(bin_cnt)
    lower_bounds = np.tile(np.arange(float(bin_cnt)), feature_cnt)
    bins = Bins(
        np.append(-1, slots), np.append(0, lower_bounds), np.arange(len(slots) + 1) > 0
    )
    passes = Passes([trial], bins, feature_cnt, 0.25, task_cnt)
    keys = np.arange(row_cnt)
    feature_columns = {
        "slots": [list(range(feature_cnt))] * row_cnt,
        "slot_values": matrix.tolist(),
    }
    return passes, passes.pack(
        pa.table({"key": keys, "label": keys % 2, "part": 0 * keys, **feature_columns})
    )


@pytest.mark.parametrize(
    "bin_cnt", [4, 400], ids=["few cells", "more cells than values"]
)
@pytest.mark.parametrize(
    "present", [1.0, 0.6, 0.15], ids=["dense", "with gaps", "sparse"]
)
def test_blocks_are_column_major_and_histograms_match_reference(
    monkeypatch, present, bin_cnt
):
    monkeypatch.setattr(columns, "_RUN_VALUES", 100)
    rng = np.random.default_rng(1)
    settings = replace(NO_ROW_SAMPLING_SETTINGS, column_sampling=0.6)
    matrix = np.where(
        rng.random((300, 10)) < present, 4 * rng.random((300, 10)), np.nan
    )
    passes, block = make_packed_block(matrix, ModelSplit(settings), bin_cnt)
    assert (
        np.diff(ColumnBlock(*block).offsets).tolist()
        == np.isfinite(matrix).sum(axis=0).tolist()
    )

    expected = {}
    for row_idx, row in enumerate(matrix):
        slots = (
            slot for slot in settings.offered_slots(10, 1, 1) if not np.isnan(row[slot])
        )
        for bin_idx in (0, *(1 + slot * bin_cnt + int(row[slot]) for slot in slots)):
            cell = (1 if row[3] < 2 else 2) * len(passes.bins.slots) + bin_idx
            expected[cell] = expected.get(cell, 0) + np.array(
                [2 - 4 * (row_idx % 2), 1]
            )
    stump = np.array(
        [
            (0, 1, 3, 2, False, 0, 0, 0),
            (1, 1, 0, 0, 0, 0, 0, 0),
            (1, 2, 0, 0, 0, 0, 0, 0),
        ],
        NODE_DTYPE,
    )
    [(_, (cells, sums))] = passes.bin_histograms(
        [block, block], TreeLevel(0, 1, [], stump)
    )
    assert (
        cells.tolist() == sorted(expected)
        and (sums == [2 * expected[cell] for cell in cells]).all()
    )


def test_margins_are_correct_when_trees_exceed_dense_table_capacity(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = np.where(rng.random((50, 6)) < 0.5, 4 * rng.random((50, 6)), np.nan)
    passes, block = make_packed_block(matrix, ModelSplit(NO_ROW_SAMPLING_SETTINGS))
    slots = [0, 1, 2, 0, 5, 5, 1]
    leaves = [(1, 1, 0, 0, 0, 0, 0, 0), (1, 2, 0, 0, 0, 0, 1, 0)]
    trees_by_round = [
        [np.array([(0, 1, slot, 2, True, 0, 0, 0), *leaves], NODE_DTYPE)]
        for slot in slots
    ]
    monkeypatch.setattr(columns, "_TABLE_CELLS", 100)
    assert (
        ColumnBlock(*passes.advance(block, trees_by_round)).margins[0]
        == (matrix[:, slots] >= 2).sum(axis=1)
    ).all()


@pytest.fixture(scope="module")
def rows(spark):
    return examples(spark, 600)


def trees_to_lists(result: newton.BoostingResult) -> list:
    return [[tree.tolist() for tree in trees] for trees in result.trees]


@pytest.mark.parametrize(
    ("block_cnt", "task_cnt"), [(0, 0), (1, 1), (4, 4), (24, 12), (60, 12), (360, 24)]
)
def test_task_count_is_multiple_of_core_count_given_enough_blocks(block_cnt, task_cnt):
    assert (
        newton.task_count(
            block_cnt, block_cnt * Boosting().block_values, 12, Boosting()
        )
        == task_cnt
    )


def test_higher_parallelism_produces_identical_trees(rows, monkeypatch):
    trials = [ModelSplit(replace(NO_ROW_SAMPLING_SETTINGS, block_values=600))]
    single_task_trees = trees_to_lists(newton.fit_boosted_trees(rows, "id", trials))
    monkeypatch.setattr(newton, "_VALUES_WORTH_A_TASK", 1)
    assert (
        trees_to_lists(newton.fit_boosted_trees(rows, "id", trials))
        == single_task_trees
    )


@pytest.mark.parametrize(("bin_cnt", "share_cnt"), [(4, 1), (5000, 4)])
def test_histogram_uses_minimum_shard_count_for_its_size(bin_cnt, share_cnt):
    matrix = 4 * np.random.default_rng(3).random((100, 10))
    root_level = TreeLevel(0, 1, [], np.zeros(1, NODE_DTYPE))
    passes, block = make_packed_block(
        matrix, ModelSplit(NO_ROW_SAMPLING_SETTINGS), bin_cnt, task_cnt=12
    )
    shards = [
        cells.tolist() for _, (cells, _) in passes.bin_histograms([block], root_level)
    ]
    [(_, (unsharded_cells, _))] = replace(passes, task_cnt=1).bin_histograms(
        [block], root_level
    )
    assert [cells[0] for cells in shards] == [0] * share_cnt
    assert (
        sorted(cell for cells in shards for cell in cells[1:])
        == unsharded_cells[1:].tolist()
    )


def test_batched_trials_share_one_job_per_level_and_match_separate_fits(
    rows, monkeypatch
):
    trials = [
        ModelSplit(
            replace(
                NO_ROW_SAMPLING_SETTINGS,
                max_depth=depth,
                block_values=1200,
                task_blocks=1,
            ),
            [0],
        )
        for depth in (2, 1, 3)
    ]
    separate_trees = [
        trees_to_lists(newton.fit_boosted_trees(rows, "id", [trial], col("id") % 7 / 6))
        for trial in trials
    ]

    jobs, original_run = [], newton._TreeGrower._run
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(
        newton._TreeGrower, "_run", lambda *args: jobs.append(1) or original_run(*args)
    )
    batched_trees = trees_to_lists(
        newton.fit_boosted_trees(rows, "id", trials, col("id") % 7 / 6)
    )
    assert (
        batched_trees == [[tree for (tree,) in trees] for trees in zip(*separate_trees)]
        and len(jobs) == 2 * 3
    )


@pytest.fixture
def refitted_rounds(monkeypatch) -> list[int]:
    """Record the rounds refitted on all rows, blocking the search after its first round until the refit starts."""
    recorded_rounds = []
    refit_started = Event()
    original_grow = newton._TreeGrower.grow

    def grow_spy(grower, round_nos):
        if not grower._trials[0].measured:
            recorded_rounds.extend(round_nos)
            refit_started.set()
        assert round_nos[0] == 1 or refit_started.wait(120)
        return original_grow(grower, round_nos)

    monkeypatch.setattr(newton._TreeGrower, "grow", grow_spy)
    return recorded_rounds


def test_refit_runs_concurrently_with_early_stopping_search(rows, refitted_rounds):
    settings = replace(
        NO_ROW_SAMPLING_SETTINGS, max_rounds=5, patience=2, checkpoint_rounds=1
    )
    model = ConversionModel.fit(rows, "id", settings)
    assert refitted_rounds == list(range(1, model.rounds + 1))
    fixed_rounds_model = ConversionModel.fit(
        rows, "id", settings.with_rounds(model.rounds)
    )
    assert model.to_document()["trees"] == fixed_rounds_model.to_document()["trees"]


def test_search_failure_stops_concurrent_refit(spark):
    def failing_search(on_best):
        on_best(3)
        raise OSError("stopped")

    target_rounds = []
    with pytest.raises(OSError, match="stopped"):
        newton.run_search_and_fit(spark, failing_search, target_rounds.extend)
    assert target_rounds == [3]


def test_histograms_are_shuffled_only_above_size_threshold(rows, monkeypatch):
    shuffles = []
    original_partition_by = RDD.partitionBy
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda *args: shuffles.append(1) or original_partition_by(*args),
    )
    trials = [
        ModelSplit(replace(NO_ROW_SAMPLING_SETTINGS, block_values=800, task_blocks=1))
    ]
    no_shuffle_trees = trees_to_lists(newton.fit_boosted_trees(rows, "id", trials))
    assert not shuffles
    monkeypatch.setattr(newton, "_CELLS_WITHOUT_A_SHUFFLE", 100)
    assert (
        trees_to_lists(newton.fit_boosted_trees(rows, "id", trials)) == no_shuffle_trees
        and len(shuffles) == 2
    )


def test_margin_histograms_are_aggregated_per_task_and_merge_without_overflow():
    matrix = np.arange(60.0)[:, None] % 4
    trial = ModelSplit(NO_ROW_SAMPLING_SETTINGS, [0], [0])
    stump = np.array(
        [
            (0, 1, 0, 3, False, 0, 0, 0),
            (1, 1, 0, 0, 0, 0, -1, 0),
            (1, 2, 0, 0, 0, 0, 1, 0),
        ],
        NODE_DTYPE,
    )
    passes, block = make_packed_block(matrix, trial)
    [(_, histogram)] = passes.margin_histograms([block] * 3, [[stump]])
    assert [array.tolist() for array in histogram] == [
        [-1, 1],
        [[45, 90], [45, 0]],
    ] and histogram[1].itemsize == 1
    assert passes.ranking(histogram) == (0.75 * 90 * 90, 90, 90)
    assert passes.ranking(merge_histograms(*[histogram] * 10)) == (
        0.75 * 900 * 900,
        900,
        900,
    )


def test_exact_split_search_emits_one_histogram_per_task_for_all_candidate_bins():
    rng = np.random.default_rng(4)
    root_level = TreeLevel(0, 1, [], np.zeros(1, NODE_DTYPE))
    matrix = 4 * rng.random((200, 5))
    matrix[:, 2] = np.where(
        np.arange(200) % 2, rng.uniform(1.5, 2, 200), rng.uniform(1, 1.4, 200)
    )
    passes, block = make_packed_block(
        matrix, ModelSplit(replace(NO_ROW_SAMPLING_SETTINGS, exact_splits=True))
    )
    [(_, bin_histogram)] = passes.bin_histograms([block, block], root_level)
    _, candidate_bins = passes.cuts_between_bins(bin_histogram, 0)
    [(_, value_histogram)] = passes.value_histograms(
        [block, block], root_level, candidate_bins["cell"]
    )
    [split] = passes.cuts_inside_bins(value_histogram, 0, candidate_bins[::-1])
    assert len(candidate_bins) > 5 and (split["slot"], split["threshold"]) == (
        2,
        matrix[1::2, 2].min(),
    )
