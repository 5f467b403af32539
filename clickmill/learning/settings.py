"""Hyperparameters for gradient-boosted tree models."""

from dataclasses import dataclass, replace

import numpy as np

from clickmill.arrays import salted_hash


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of a boosted model. Their meaning is independent of the row count and the cluster.

    With G and H the sums of the loss's gradient and Hessian over its rows, a leaf adds
    ``-learning_rate * G / (H + l2_penalty)`` to their margins. A split needs H of at least ``min_leaf_weight`` on each
    side and a gain above ``min_gain``. Each tree samples ``row_sampling`` of the rows and ``column_sampling`` of the
    feature slots, and each of its levels samples ``level_sampling`` of those slots.

    The final trees are always fitted on all training rows. With ``patience`` 0 there are ``max_rounds`` of them.
    Otherwise a trial holds out ``watch_share`` of the rows for validation, and the number of trees is the round with
    the best validation AUC. The search stops early, ``patience`` rounds after that round.

    A slot's distinct values are divided evenly into at most ``max_bins`` bins, and splits fall on bin boundaries. With
    ``exact_splits`` they can fall between any two values: a second pass searches bins that may contain a better split.
    Rows with both dense and sparse features are read as sparse if ``absent_is_missing``.

    Rows are hash-partitioned into blocks of about ``block_values`` feature values. A task holds at most ``task_blocks``
    blocks, and the fit is checkpointed every ``checkpoint_rounds`` rounds; these two do not affect the result.
    """

    max_depth: int = 5
    learning_rate: float = 0.25
    row_sampling: float = 0.8
    column_sampling: float = 1.0
    level_sampling: float = 1.0
    positive_weight: float = 1.0
    l2_penalty: float = 1.0
    min_leaf_weight: float = 1.0
    min_gain: float = 1e-6
    max_rounds: int = 450
    patience: int = 20
    watch_share: float = 0.1
    max_bins: int = 32
    exact_splits: bool = False
    absent_is_missing: bool = False
    block_values: int = 1_000_000
    task_blocks: int = 16
    checkpoint_rounds: int = 5
    seed: int = 27

    def __post_init__(self):
        if (
            min(
                self.max_depth,
                self.max_rounds,
                self.max_bins,
                self.task_blocks,
                self.checkpoint_rounds,
            )
            < 1
        ):
            raise ValueError("depth, rounds, bins and blocks must be at least 1")
        if not all(
            0 < rate <= 1
            for rate in (self.row_sampling, self.column_sampling, self.level_sampling)
        ):
            raise ValueError("sampling shares must be above 0 and at most 1")
        if min(self.l2_penalty, self.min_leaf_weight) < 0 or self.positive_weight <= 0:
            raise ValueError(
                "penalties and weights cannot be negative, and positives need a weight"
            )

    def with_rounds(self, rounds: int) -> "Boosting":
        return replace(self, max_rounds=rounds, patience=0)

    def offered_slots(self, width: int, round_no: int, level: int = 0) -> np.ndarray:
        """Return the feature slots sampled as split candidates for the given round and level, in ascending order."""
        slots = np.arange(width)
        for stage, rate in (
            (0, self.column_sampling),
            (level + 1, self.level_sampling),
        ):
            sample_size = max(int(round(rate * len(slots), 9)), 1)
            slots = slots[
                np.argsort(salted_hash(slots, self.seed, round_no, stage))[:sample_size]
            ]
        return np.sort(slots)
