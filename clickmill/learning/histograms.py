"""Gradient and Hessian histograms per node and bin, and histogram-based split finding (Chen and Guestrin, 2016).

A *histogram* is a tuple of sorted keys and one row of sums per key. It is sparse: only observed keys are stored. Sums
are fixed-point multiples of a tiny ``unit``, so merging histograms gives bit-identical results in any order.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from clickmill.arrays import run_start_mask
from clickmill.learning.settings import Boosting
from clickmill.learning.trees import NODE_DTYPE

Histogram = tuple[np.ndarray, np.ndarray]

# A candidate split of a node, with the gradient and Hessian sums of the rows below the threshold, the rows with a
# missing value, and all of the node's rows. ``cell`` is the histogram key of the bin that starts at the threshold.
SPLIT_DTYPE = np.dtype(
    [
        ("node", int),
        ("cell", int),
        ("slot", int),
        ("threshold", float),
        ("below", float, 2),
        ("missing", float, 2),
        ("total", float, 2),
        ("missing_left", bool),
        ("gain", float),
    ]
)

# Sums that differ by at most _ROUNDING_UNITS are treated as equal, and a child lighter than _LEAST_WEIGHT as empty.
_ROUNDING_UNITS, _LEAST_WEIGHT = 4096, 1e-9


class Bins(NamedTuple):
    """Each bin's slot, lower bound and whether it holds multiple distinct values.

    Bin 0 (slot -1) counts every row once, so it holds the node totals.
    """

    slots: np.ndarray
    lows: np.ndarray
    is_mixed: np.ndarray

    def find(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value."""
        return (
            np.searchsorted(
                pack_pairs(self.slots, self.lows), pack_pairs(slots, values), "right"
            )
            - 1
        ).astype(np.int32)


def pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack pairs into complex numbers, which add component-wise and sort lexicographically."""
    pairs = np.empty(len(first), complex)
    pairs.real, pairs.imag = first, second
    return pairs


def to_fixed_point(columns: Iterable[np.ndarray], unit: float) -> np.ndarray:
    return np.rint(np.column_stack(list(columns)) / unit).astype(np.int64)


def build_histogram(
    keys: np.ndarray, columns: list[np.ndarray], unit: float
) -> Histogram:
    """Build a histogram by summing each column per key. Every column must have the same length as ``keys``."""
    if keys.dtype.kind == "i" and keys.max(initial=0) < 4 * len(keys):
        distinct_keys = np.flatnonzero(np.bincount(keys))
        sums = [np.bincount(keys, column)[distinct_keys] for column in columns]
    else:
        distinct_keys, group_ids = np.unique(keys, return_inverse=True)
        sums = [np.bincount(group_ids, column) for column in columns]
    return distinct_keys, to_fixed_point(sums, unit)


def merge_histograms(*histograms: Histogram) -> Histogram:
    if (
        len(non_empty := [histogram for histogram in histograms if len(histogram[0])])
        < 2
    ):
        return (non_empty or histograms)[0]
    keys, sums = map(np.concatenate, zip(*non_empty))
    keys = keys.take(order := np.argsort(keys, kind="stable"))
    group_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    # The cumulative sums may overflow and wrap around, but their differences remain exact.
    cumulative_sums = np.cumsum(sums.take(order, axis=0), axis=0, dtype=np.int64).take(
        group_ends, axis=0
    )
    return keys.take(group_ends), np.diff(cumulative_sums, axis=0, prepend=0)


def merged_by_key(
    pieces: Iterable[tuple[Hashable, Histogram]],
) -> Iterator[tuple[Hashable, Histogram]]:
    histograms_by_key = defaultdict(list)
    for key, histogram in pieces:
        histograms_by_key[key].append(histogram)
    return (
        (key, merge_histograms(*histograms_by_key.pop(key)))
        for key in list(histograms_by_key)
    )


def find_bin_splits(
    histogram: Histogram, bins: Bins, unit: float, settings: Boosting
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split on a bin boundary, and the candidate bins that might contain a better split.

    The keys are ``node * len(bins.slots) + bin``. A candidate bin is represented by the split at its lower bound.
    Candidates are returned only if the histogram has a third sum holding the absolute gradients.
    """
    cells = histogram[0]
    sums = np.ascontiguousarray(histogram[1].T)
    nodes = cells // len(bins.slots)
    bin_ids = cells - nodes * len(bins.slots)
    slot_starts = np.flatnonzero(
        run_start_mask(nodes) | run_start_mask(bins.slots.take(bin_ids))
    )
    bin_sums = sums[:2]
    lengths = np.diff(slot_starts, append=len(cells))
    is_total = bin_ids.take(slot_starts) == 0
    prefix_sums = np.cumsum(bin_sums, axis=1) - bin_sums
    slot_prefix_sums = prefix_sums.take(slot_starts, axis=1)
    slot_sums = np.diff(slot_prefix_sums, append=bin_sums.sum(axis=1, keepdims=True))
    total = slot_sums[:, is_total].take(np.cumsum(is_total) - 1, axis=1)
    missing = unit * (total - slot_sums) * (np.abs(total - slot_sums) > _ROUNDING_UNITS)
    below = unit * (prefix_sums - slot_prefix_sums.repeat(lengths, axis=1))
    split_stats = (
        below,
        missing.repeat(lengths, axis=1),
        (unit * total).repeat(lengths, axis=1),
    )

    def build_splits(indices: np.ndarray) -> np.ndarray:
        splits = np.zeros(len(indices), SPLIT_DTYPE)
        split_bins = bin_ids[indices]
        splits["node"], splits["cell"] = nodes[indices], cells[indices]
        splits["slot"], splits["threshold"] = (
            bins.slots[split_bins],
            bins.lows[split_bins],
        )
        splits["below"], splits["missing"], splits["total"] = (
            stat[:, indices].T for stat in split_stats
        )
        return _evaluate_splits(splits, settings)

    best_splits = best_split_per_node(
        build_splits(
            _argmax_per_node(np.maximum(*_split_gains(*split_stats, settings)), nodes)
        )
    )
    if len(sums) < 3:
        return best_splits, best_splits[:0]
    upper_bounds = _gain_upper_bounds(*split_stats, unit * sums, settings)
    best_gains = best_splits["gain"][np.searchsorted(best_splits["node"], nodes)]
    candidate_indices = np.flatnonzero(
        bins.is_mixed[bin_ids]
        & (upper_bounds > np.maximum(best_gains, settings.min_gain))
    )
    candidate_bins = build_splits(candidate_indices)
    candidate_bins["gain"] = upper_bounds[candidate_indices]
    return best_splits, candidate_bins


def find_exact_splits(
    histogram: Histogram, candidate_bins: np.ndarray, unit: float, settings: Boosting
) -> np.ndarray:
    """Return each node's best split within the candidate bins. Histogram keys are ``pack_pairs(cell, value)``."""
    (keys, sums), candidate_bins = (
        histogram,
        candidate_bins[np.argsort(candidate_bins["cell"])],
    )
    is_cell_start = run_start_mask(keys.real)
    prefix_sums = np.cumsum(sums, axis=0) - sums
    splits = candidate_bins.take(np.searchsorted(candidate_bins["cell"], keys.real))
    splits["threshold"] = keys.imag
    splits["below"] += unit * (
        prefix_sums - prefix_sums[is_cell_start][np.cumsum(is_cell_start) - 1]
    )
    splits = _evaluate_splits(splits, settings)
    return best_split_per_node(splits[_argmax_per_node(splits["gain"], splits["node"])])


def best_split_per_node(splits: np.ndarray) -> np.ndarray:
    """Return each node's highest-gain split, breaking ties by lowest slot and then lowest threshold."""
    splits = splits[
        np.lexsort(
            (splits["threshold"], splits["slot"], -splits["gain"], splits["node"])
        )
    ]
    return splits[run_start_mask(splits["node"])]


def prune_candidate_bins(
    candidate_bins: np.ndarray, best_splits: np.ndarray
) -> np.ndarray:
    """Keep the candidate bins whose upper bound on the gain exceeds the gain of their node's best split."""
    return candidate_bins[
        candidate_bins["gain"]
        > best_splits["gain"][
            np.searchsorted(best_splits["node"], candidate_bins["node"])
        ]
    ]


def apply_splits(
    tree: np.ndarray, splits: np.ndarray, settings: Boosting
) -> np.ndarray:
    """Return the tree with two new leaves under each deepest-level node whose best split exceeds ``min_gain``."""

    def set_node_stats(
        nodes: np.ndarray, indices: np.ndarray | slice, sums: np.ndarray
    ) -> None:
        nodes["value"][indices] = (
            -settings.learning_rate
            * sums[:, 0]
            / _regularized_hessian(sums[:, 1], settings)
        )
        nodes["weight"][indices] = sums[:, 1]

    tree = tree.copy()
    accepted = splits[splits["gain"] > settings.min_gain]
    set_node_stats(tree, splits["node"], splits["total"])
    for name in ("slot", "threshold", "missing_left", "gain"):
        tree[name][accepted["node"]] = accepted[name]

    leaves = np.zeros(2 * len(accepted), NODE_DTYPE)
    leaves["depth"], leaves["left"] = tree["depth"][-1] + 1, len(tree) + np.arange(
        len(leaves)
    )
    tree["left"][accepted["node"]] = leaves["left"][::2]
    left_sums = (
        accepted["below"] + accepted["missing"] * accepted["missing_left"][:, None]
    )
    set_node_stats(leaves, slice(0, None, 2), left_sums)
    set_node_stats(leaves, slice(1, None, 2), accepted["total"] - left_sums)
    return np.concatenate([tree, leaves])


def _regularized_hessian(hessians: np.ndarray, settings: Boosting) -> np.ndarray:
    return np.maximum(hessians + settings.l2_penalty, _LEAST_WEIGHT)


def _structure_score(sums: np.ndarray, settings: Boosting) -> np.ndarray:
    """Compute the structure score. Here and below, arrays of sums hold gradients in row 0 and Hessians in row 1."""
    return sums[0] ** 2 / _regularized_hessian(sums[1], settings)


def _split_gains(
    below: np.ndarray, missing: np.ndarray, total: np.ndarray, settings: Boosting
) -> list[np.ndarray]:
    """Return the split gains with missing values sent right, followed by the gains with them sent left."""
    parent_score = _structure_score(total, settings)
    min_weight = max(settings.min_leaf_weight, _LEAST_WEIGHT)

    def compute_gain(left: np.ndarray) -> np.ndarray:
        right = total - left
        gains = (
            _structure_score(left, settings)
            + _structure_score(right, settings)
            - parent_score
        )
        return np.where(np.minimum(left[1], right[1]) >= min_weight, gains, -np.inf)

    return [
        gain_if_right := compute_gain(below),
        compute_gain(below + missing) if missing.any() else gain_if_right,
    ]


def _evaluate_splits(splits: np.ndarray, settings: Boosting) -> np.ndarray:
    """Set each split's gain and best direction for missing values. On a tie, missing values are routed like 0."""
    gain_if_right, gain_if_left = _split_gains(
        splits["below"].T, splits["missing"].T, splits["total"].T, settings
    )
    splits["gain"] = np.maximum(gain_if_left, gain_if_right)
    splits["missing_left"] = np.where(
        gain_if_left == gain_if_right,
        splits["threshold"] > 0,
        gain_if_left > gain_if_right,
    )
    return splits


def _argmax_per_node(gains: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the indices of each node's maximum gain, or its first index if it has no valid split.

    ``nodes`` must be sorted.
    """
    is_node_start = run_start_mask(nodes)
    is_max = (
        gains
        == np.maximum.reduceat(gains, np.flatnonzero(is_node_start))[
            np.cumsum(is_node_start) - 1
        ]
    )
    return np.flatnonzero(is_max & (is_node_start | np.isfinite(gains)))


def _gain_upper_bounds(
    below: np.ndarray,
    missing: np.ndarray,
    total: np.ndarray,
    sums: np.ndarray,
    settings: Boosting,
) -> np.ndarray:
    """Return an upper bound on the gain of any split inside each bin, given the split at the bin's lower bound.

    A bin's prefix sums lie within a bounding box. The gain is convex in those sums, so its maximum is at a corner.
    """
    gradients, hessians, abs_gradients = sums
    corners = product(
        ((gradients - abs_gradients) / 2, (gradients + abs_gradients) / 2),
        (0 * hessians, hessians),
    )
    left_sums = (
        below + np.array(corner) + missing_sums
        for corner in corners
        for missing_sums in (0, missing)
    )
    child_scores = [
        _structure_score(left, settings) + _structure_score(total - left, settings)
        for left in left_sums
    ]
    return np.max(child_scores, axis=0) - _structure_score(total, settings)
