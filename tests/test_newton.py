"""Tests that splits and leaves match brute force, and that training never repeats rounds or depends on partitioning."""

import pickle
from dataclasses import replace
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from clickmill.learning import histograms, newton, trees
from clickmill.learning.blocks import ColumnBlock, Passes, ModelSplit
from clickmill.learning.boosting import ConversionModel
from clickmill.learning.settings import Boosting
from clickmill.learning.trees import NODE_DTYPE, is_split
from clickmill.sources.storage import materialize
from clickmill.sources.tables import create_local_df
from tests.support import collect_sorted_rows, table

EXACT_SETTINGS = Boosting(
    max_depth=3,
    row_sampling=1.0,
    column_sampling=0.9,
    level_sampling=0.8,
    positive_weight=5.0,
    l2_penalty=3.0,
    min_leaf_weight=4.0,
    max_bins=1000,
    exact_splits=True,
    checkpoint_rounds=2,
).with_rounds(3)


def check_tree(
    tree, matrix, labels, margins, settings: Boosting, round_no: int
) -> np.ndarray:
    """Check a tree against an exhaustive split search and return the updated margins. NaN marks a missing value."""
    probs = 1 / (1 + np.exp(-margins))
    weights = np.where(labels == 1, settings.positive_weight, 1)
    gradients = weights * (probs - labels)
    hessians = weights * probs * (1 - probs)
    new_margins = margins.copy()

    def score_nodes(masks: np.ndarray) -> np.ndarray:
        return (masks @ gradients) ** 2 / np.maximum(
            masks @ hessians + settings.l2_penalty, 1e-9
        )

    def compute_gains(
        mask: np.ndarray, slot: int, thresholds: np.ndarray, missing_left: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        left = mask & np.where(
            np.isnan(matrix[:, slot]),
            missing_left,
            matrix[:, slot] < thresholds[:, None],
        )
        is_allowed = (
            np.minimum(left @ hessians, (mask & ~left) @ hessians)
            >= settings.min_leaf_weight
        )
        return (
            np.where(
                is_allowed,
                score_nodes(left) + score_nodes(mask & ~left) - score_nodes(mask),
                -np.inf,
            ),
            left,
        )

    def check_node(node_index: int, mask: np.ndarray) -> None:
        node = tree[node_index]
        sampled_slots = settings.offered_slots(
            matrix.shape[1], round_no, int(node["depth"])
        )
        candidates = product(
            sampled_slots if node["depth"] < settings.max_depth else [], (False, True)
        )
        thresholds = {
            slot: np.append(np.unique(matrix[mask, slot]), np.inf)
            for slot in sampled_slots
        }
        best_gain = max(
            (
                compute_gains(mask, slot, thresholds[slot], missing_left)[0].max()
                for slot, missing_left in candidates
            ),
            default=0,
        )
        if best_gain <= settings.min_gain:
            value = (
                -settings.learning_rate
                * (mask @ gradients)
                / (mask @ hessians + settings.l2_penalty)
            )
            assert not is_split(tree)[node_index] and node["value"] == pytest.approx(
                value, abs=1e-10
            )
            new_margins[mask] += node["value"]
            return
        [gain], [left] = compute_gains(
            mask, node["slot"], np.array([node["threshold"]]), node["missing_left"]
        )
        assert node["slot"] in sampled_slots and [gain, node["gain"]] == pytest.approx(
            [best_gain, best_gain], abs=1e-8
        )
        check_node(node["left"], left)
        check_node(node["left"] + 1, mask & ~left)

    check_node(0, np.ones(len(labels), bool))
    return new_margins


def check_model(
    model: ConversionModel, matrix: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    margins = np.zeros(len(labels))
    for round_no, tree in enumerate(model.trees, start=1):
        margins = check_tree(tree, matrix, labels, margins, model.settings, round_no)
    return 1 / (1 + np.exp(-margins))


@pytest.fixture(scope="module")
def sample(spark):
    """Return a sparse training DataFrame, the equivalent dense matrix and the labels.

    The features include ties, a binary flag, a constant, empty slots and informative missing values.
    """
    rng = np.random.default_rng(5)
    matrix = np.full((400, 20), np.nan)
    matrix[:, :6] = rng.normal(size=(400, 6))
    matrix[:, 1], matrix[:, 2], matrix[:, 3] = (
        np.round(matrix[:, 1]),
        matrix[:, 2] > 0,
        7,
    )
    logits = matrix[:, 0] * matrix[:, 1] + 2 * matrix[:, 4] - 1
    matrix[rng.random(matrix.shape) < 0.25] = np.nan
    labels = (rng.logistic(size=400) < logits + 2 * np.isnan(matrix[:, 5])).astype(int)
    sparse_rows = [
        (
            row_id,
            int(label),
            len(row),
            np.flatnonzero(~np.isnan(row)).tolist(),
            row[~np.isnan(row)].tolist(),
        )
        for row_id, (label, row) in enumerate(zip(labels, matrix))
    ]
    schema = "id bigint, label int, slot_cnt int, slots array<int>, slot_values array<double>"
    return (
        materialize(
            create_local_df(spark, [*sparse_rows, (400, None, 20, [0], [1.0])], schema)
        ),
        matrix,
        labels,
    )


@pytest.fixture
def fitted_rounds(monkeypatch) -> list[int]:
    """Record the boosting rounds that ran Spark jobs. Add -n to the list to inject a failure at round n."""
    rounds = []
    original_grow = newton._TreeGrower.grow

    def spy_grow(grower, round_nos):
        if any(-round_no in rounds for round_no in round_nos):
            raise OSError("stopped")
        rounds.extend(round_nos)
        return original_grow(grower, round_nos)

    monkeypatch.setattr(newton._TreeGrower, "grow", spy_grow)
    return rounds


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"max_bins": 3, "block_values": 300, "task_blocks": 3},
        {"l2_penalty": 0.0, "min_leaf_weight": 0.5},
    ],
    ids=["a bin per value", "few bins on several tasks", "no penalty"],
)
def test_trees_and_scores_match_brute_force(sample, changes):
    df, matrix, labels = sample
    model = ConversionModel.fit(df, "id", replace(EXACT_SETTINGS, **changes))
    scores = [
        score
        for _, score in collect_sorted_rows(model.score(df.dropna()), "id", "score")
    ]
    assert len(model.trees[0]) > 5 and scores == pytest.approx(
        check_model(model, matrix, labels), abs=1e-12
    )


def test_tree_without_valid_split_applies_root_value_to_all_rows(spark, sample):
    df, _, labels = sample
    settings = replace(EXACT_SETTINGS, min_leaf_weight=1000.0).with_rounds(1)
    weights = np.where(labels == 1, settings.positive_weight, 1)
    value = (
        -settings.learning_rate
        * (weights @ (0.5 - labels))
        / (weights.sum() / 4 + settings.l2_penalty)
    )
    for train_df, expected in ((df, value), (df.limit(0), 0)):
        [root] = (
            ConversionModel.fit(train_df, "id", settings).roots(spark, 20).collect()
        )
        assert root[2:] == pytest.approx((None, None, None, None, expected, expected))


def test_interrupted_fit_resumes_to_identical_trees_after_repartitioning(
    spark, sample, tmp_path, fitted_rounds, monkeypatch
):
    df, checkpoint_dir = sample[0], str(tmp_path)
    settings = Boosting(
        max_depth=2, column_sampling=0.7, block_values=300, checkpoint_rounds=2
    ).with_rounds(7)
    expected_trees = ConversionModel.fit(df, "id", settings).to_document()["trees"]

    fitted_rounds[:] = [-7]
    with pytest.raises(OSError, match="stopped"):
        ConversionModel.fit(df, "id", settings, checkpoint_dir)
    # Deliberately truncate the last checkpoint to simulate a crash mid-write.
    [last_checkpoint] = tmp_path.glob("*/000005.json")
    newton.storage.write_text_chunks(
        spark, str(last_checkpoint), [last_checkpoint.read_text()[:100]]
    )

    fitted_rounds.clear()
    monkeypatch.setattr(newton, "_FAN_IN", 2)
    resumed_model = ConversionModel.fit(
        df.repartition(3), "id", replace(settings, task_blocks=3), checkpoint_dir
    )
    assert (
        fitted_rounds == [5, 6, 7]
        and resumed_model.to_document()["trees"] == expected_trees
    )
    assert (
        ConversionModel.fit(
            df, "id", settings.with_rounds(3), checkpoint_dir
        ).to_document()["trees"]
        == expected_trees[:3]
    )
    assert fitted_rounds == [5, 6, 7]

    ConversionModel.fit(
        df.withColumn("label", 1 - col("label")),
        "id",
        settings.with_rounds(1),
        checkpoint_dir,
    )
    assert fitted_rounds == [5, 6, 7, 1]
    assert not list(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*")
    )


def test_trial_fits_each_round_once_and_stops_early(sample, fitted_rounds):
    settings = Boosting(
        max_depth=2, learning_rate=1.0, max_rounds=200, patience=3, checkpoint_rounds=50
    )
    trial = newton.fit_boosted_trees(
        sample[0], "id", [ModelSplit(settings, [0, 1], [2])], col("id") % 3
    )
    assert (
        fitted_rounds == list(range(1, newton.best_round(trial.watched) + 4))
        and len(trial.trees) < 200
    )


def test_evicted_blocks_are_restored_from_checkpoint(sample, monkeypatch):
    df, matrix, labels = sample
    original_grow = newton._TreeGrower.grow

    def unpersist_and_grow(grower, round_nos):
        assert grower.blocks.isCheckpointed() and grower.blocks.getNumPartitions() == 2
        grower.blocks.unpersist(blocking=True)
        return original_grow(grower, round_nos)

    monkeypatch.setattr(newton._TreeGrower, "grow", unpersist_and_grow)
    settings = replace(
        EXACT_SETTINGS,
        max_depth=1,
        block_values=600,
        task_blocks=2,
        checkpoint_rounds=1,
    )
    check_model(ConversionModel.fit(df, "id", settings), matrix, labels)


@pytest.mark.parametrize("present", [1.0, 0.6], ids=["dense", "with gaps"])
def test_binned_blocks_are_compact_and_reach_same_leaves_as_raw_values(present):
    rng, (num_rows, num_slots) = np.random.default_rng(2), (2000, 40)
    matrix = rng.choice(
        [-np.inf, -5, -1, -0.5, 0, 0.3, 1, 7, np.inf], (num_rows, num_slots)
    )
    matrix[rng.random(matrix.shape) >= present] = np.nan
    # The last slot has no bins; all other slots have values below their first bin.
    slots = np.arange(num_slots - 1).repeat(9)
    lower_bounds = np.tile(np.arange(-1.0, 8), num_slots - 1)
    bins = histograms.Bins(
        np.append(-1, slots), np.append(0, lower_bounds), np.ones(len(slots) + 1, bool)
    )
    passes = Passes([ModelSplit(Boosting())], bins, num_slots, unit=1e-9, task_cnt=1)
    feature_columns = {
        "slots": [list(range(num_slots))] * num_rows,
        "slot_values": matrix.tolist(),
    }
    block = passes.pack(
        pa.table(
            {
                "key": range(num_rows),
                "label": [0] * num_rows,
                "part": [0] * num_rows,
                **feature_columns,
            }
        )
    )
    assert ColumnBlock(*block).values is None and ColumnBlock(
        *block
    ).bins.nbytes == 2 * np.count_nonzero(~np.isnan(matrix))

    for slot, threshold, missing_left in product(
        (0, 17, num_slots - 2), (-1, 0, 1, 7), (False, True)
    ):
        leaves = [(1, node_index, 0, 0, 0, 0, node_index, 0) for node_index in (1, 2)]
        stump = np.array(
            [(0, 1, slot, threshold, missing_left, 0, 0, 0), *leaves], NODE_DTYPE
        )
        goes_left = np.where(
            np.isnan(matrix[:, slot]), missing_left, matrix[:, slot] < threshold
        )
        assert (
            ColumnBlock(*passes.advance(block, [[stump]])).margins[0]
            == np.where(goes_left, 1, 2)
        ).all()


@pytest.mark.parametrize("table_cells", [1, 500, 1 << 21])
def test_sparse_margins_match_naive_forest_traversal(monkeypatch, table_cells):
    monkeypatch.setattr(trees, "_TABLE_CELLS", table_cells)
    rng = np.random.default_rng(3)
    num_slots = 90
    node_indices = np.arange(15)
    matrix = np.where(
        rng.random((200, num_slots)) < 0.15, rng.normal(size=(200, num_slots)), np.nan
    )
    matrix[:2] = matrix[-1] = np.nan
    forest = np.zeros((10, len(node_indices)), NODE_DTYPE)
    forest["depth"], forest["left"] = np.log2(node_indices + 1), np.where(
        node_indices < 7, 2 * node_indices + 1, node_indices
    )
    forest["slot"], forest["missing_left"] = (
        rng.integers(high, size=forest.shape) for high in (num_slots, 2)
    )
    forest["threshold"], forest["value"] = rng.normal(size=(2, *forest.shape))

    def traverse_forest(row: np.ndarray, margin: float) -> float:
        for tree in forest:
            node = tree[0]
            for _ in range(3):
                goes_left = (
                    node["missing_left"]
                    if np.isnan(value := row[node["slot"]])
                    else value < node["threshold"]
                )
                node = tree[node["left"] + (not goes_left)]
            margin += node["value"]
        return margin

    feature_columns = pa.array([list(range(num_slots))] * len(matrix)), pa.array(
        matrix.tolist()
    )
    features = trees.SparseFeatures(
        *trees.flatten_sparse_rows(*feature_columns), num_slots
    )
    for row_indices in (np.arange(1, 200, 3), np.arange(0)):
        base_margins = rng.normal(size=len(row_indices))
        assert features.advance(
            base_margins, list(forest), row_indices
        ).tolist() == list(map(traverse_forest, matrix[row_indices], base_margins))
