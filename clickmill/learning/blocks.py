"""Blocks of training rows with their margins, and the per-task aggregations computed in each pass over them."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickmill.arrays import lengths_to_offsets, salted_hash, run_start_mask
from clickmill.learning.columns import (
    ColumnBlock,
    BlockColumns,
    ActiveRows,
    TreeRouting,
    build_bin_histograms,
)
from clickmill.learning.histograms import (
    Bins,
    Histogram,
    merge_histograms,
    pack_pairs,
    find_bin_splits,
    find_exact_splits,
    build_histogram,
)
from clickmill.learning.settings import Boosting
from clickmill.learning.trees import is_sparse, logistic, flatten_sparse_rows

# Split search for a level: the maximum number of shards, and the number of potentially shuffled cells per shard.
_SEARCH_SHARES, _CELLS_PER_SHARE = 32, 200_000


class ModelSplit(NamedTuple):
    """One of several jointly trained models: its settings and the folds it is trained and evaluated on."""

    settings: Boosting
    fitted: Sequence[int] = (0,)
    measured: Sequence[int] = ()


class TreeLevel(NamedTuple):
    """The next level to grow in a trial's ``tree``. The blocks' margins do not yet include the ``recent`` trees.

    Like ``ColumnBlock``, it is serialised as a plain tuple.
    """

    trial_no: int
    round_no: int
    recent: list[np.ndarray]
    tree: np.ndarray

    @property
    def first_open(self) -> int:
        """The index of the first node at the tree's deepest level."""
        return int(np.searchsorted(self.tree["depth"], self.tree["depth"][-1]))


@dataclass(frozen=True)
class Passes:
    """Executor-side training logic. Each pass maps blocks to keyed histograms, then evaluates the merged histograms."""

    trials: Sequence[ModelSplit]
    bins: Bins
    width: int
    unit: float
    task_cnt: int

    def pack(self, table: pa.Table) -> tuple:
        """Build a columnar block from a table with ``key``, ``label``, ``part``, ``slots`` and ``slot_values``."""
        table = table.sort_by("key")
        offsets, features, values = flatten_sparse_rows(
            table["slots"].combine_chunks(), table["slot_values"].combine_chunks()
        )
        keys, labels, folds = (
            table[name].to_numpy() for name in ("key", "label", "part")
        )
        matched_bins = self.bins.find(features, values)
        # Bin ids use a signed dtype so that -1 can mark a missing value.
        bins = np.where(
            self.bins.slots[matched_bins] == features, matched_bins, 0
        ).astype(np.min_scalar_type(-1 - len(self.bins.slots)))
        if len(values) == self.width * len(table):
            order = np.arange(len(values)).reshape(len(table), self.width).T.ravel()
            row_indices = None
        else:
            order = np.lexsort((bins, features))
            row_indices = np.repeat(np.arange(len(table)), np.diff(offsets))[order]
            # Sparse blocks use all their row indices at once for indexing, so they keep the native index dtype.
            if not is_sparse(self.width * len(table), len(values)):
                row_indices = row_indices.astype(np.min_scalar_type(len(table)))
        values = values[order] if any(map(self._splits_bins, self.trials)) else None
        offsets = lengths_to_offsets(np.bincount(features, minlength=self.width))
        margins = np.zeros((len(self.trials), len(table)))
        return tuple(
            ColumnBlock(
                keys, labels, folds, offsets, row_indices, values, bins[order], margins
            )
        )

    def advance(self, block: tuple, rounds: list[list[np.ndarray]]) -> tuple:
        """Return the block with each trial's margins updated by the trees from the given boosting rounds."""
        block = ColumnBlock(*block)
        columns = BlockColumns(block)
        rows = np.arange(len(block.keys))
        per_trial = zip(block.margins, *rounds)
        margins = [
            columns.advance(prev_margins, map(self._route, trees), rows)
            for prev_margins, *trees in per_trial
        ]
        return tuple(block._replace(margins=np.array(margins)))

    def cell_count(self, level: TreeLevel) -> int:
        """Return the maximum number of cells in a task's histogram for this level."""
        return (len(level.tree) - level.first_open) * (
            1 + int(self._bins_per_slot[self._offered(level)].sum())
        )

    def share_count(self, level: TreeLevel) -> int:
        return min(
            self.task_cnt,
            _SEARCH_SHARES,
            math.ceil(self.task_cnt * self.cell_count(level) / _CELLS_PER_SHARE),
        )

    def bin_histograms(
        self, blocks: Iterable[tuple], level: tuple
    ) -> Iterator[tuple[int, Histogram]]:
        """Yield gradient statistics per node and bin, sharded by node and feature. Each shard has the node totals in bin 0."""
        level = TreeLevel(*level)
        num_bins = len(self.bins.slots)
        sampled_features = self._offered(level)
        num_stats = 3 if self._splits_bins(self.trials[level.trial_no]) else 2
        partials = [(np.empty(0, int), np.empty((0, num_stats), np.int64))]
        for block, active_rows in self._open_rows(blocks, level):
            partials += build_bin_histograms(
                block, active_rows, sampled_features, num_bins, self.unit
            )
        cells, sums = merge_histograms(*partials)
        cells = cells + level.first_open * num_bins
        num_shards = self.share_count(level)
        nodes = cells // num_bins
        bin_ids = cells - nodes * num_bins
        shard_ids = ((nodes + self.bins.slots.take(bin_ids)) % num_shards).astype(
            np.uint8
        )
        is_total = bin_ids == 0
        for shard_id in range(num_shards):
            indices = np.flatnonzero((shard_ids == shard_id) | is_total)
            yield shard_id, (cells.take(indices), sums.take(indices, axis=0))

    def cuts_between_bins(
        self, histogram: Histogram, trial_no: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return find_bin_splits(
            histogram, self.bins, self.unit, self.trials[trial_no].settings
        )

    def value_histograms(
        self,
        blocks: Iterable[tuple],
        level: tuple,
        cells: np.ndarray,
        num_shards: int = 1,
    ) -> Iterator[tuple[tuple[int], Histogram]]:
        """Yield gradient statistics for the given ``bin_histograms`` cells, keyed by ``pack_pairs(cell, value)`` and sharded by cell."""
        level = TreeLevel(*level)
        num_bins = len(self.bins.slots)
        is_candidate_bin = np.bincount(cells % num_bins, minlength=num_bins) > 0
        features = np.unique(self.bins.slots[is_candidate_bin])
        partials = [(np.empty(0, complex), np.empty((0, 2), np.int64))]
        for block, (rows, nodes, grad_stats) in self._open_rows(blocks, level):
            row_to_position = np.full(len(block.keys), -1)
            row_to_position[rows] = np.arange(len(rows))
            for span in map(block.span, features):
                entries = np.flatnonzero(is_candidate_bin.take(block.bins[span]))
                positions = row_to_position[
                    entries if block.owners is None else block.owners[span][entries]
                ]
                entries, positions = (
                    span.start + entries[positions >= 0],
                    positions[positions >= 0],
                )
                entry_cells = (
                    nodes[positions] + level.first_open
                ) * num_bins + block.bins[entries]
                keys, is_requested = pack_pairs(
                    entry_cells, block.values[entries]
                ), np.isin(entry_cells, cells)
                partials.append(
                    build_histogram(
                        keys[is_requested],
                        [stat[positions[is_requested]] for stat in grad_stats[:2]],
                        self.unit,
                    )
                )
        keys, sums = merge_histograms(*partials)
        shard_ids = keys.real.astype(int) % num_shards
        for shard_id in np.unique(shard_ids).tolist():
            yield (shard_id,), (
                keys[shard_ids == shard_id],
                sums[shard_ids == shard_id],
            )

    def cuts_inside_bins(
        self, histogram: Histogram, trial_no: int, candidate_bins: np.ndarray
    ) -> np.ndarray:
        return find_exact_splits(
            histogram, candidate_bins, self.unit, self.trials[trial_no].settings
        )

    def margin_histograms(
        self, blocks: Iterable[tuple], rounds: list[list[np.ndarray]]
    ) -> Iterator[tuple[tuple[int, ...], Histogram]]:
        """Yield the positive and negative counts per distinct margin after each additional boosting round.

        Keys are (round index, trial index, evaluation fold index, margin bucket). Larger datasets use
        narrower buckets.
        """
        buckets_per_unit = math.isqrt(16 * (self.task_cnt - 1))
        if not (blocks := list(map(ColumnBlock._make, blocks))):
            return
        columns = list(map(BlockColumns, blocks))
        for trial_no, trial in enumerate(self.trials):
            routings = [self._route(trees[trial_no]) for trees in rounds]
            for fold_idx, fold in enumerate(trial.measured):
                rows_per_block = [
                    np.flatnonzero(block.parts == fold) for block in blocks
                ]
                margins = [
                    block.margins[trial_no, rows]
                    for block, rows in zip(blocks, rows_per_block)
                ]
                positive_indices = np.flatnonzero(
                    np.concatenate(
                        [
                            block.labels[rows]
                            for block, rows in zip(blocks, rows_per_block)
                        ]
                    )
                )
                for round_idx, routing in enumerate(routings):
                    margins = [
                        cols.advance(prev_margins, [routing], rows)
                        for cols, prev_margins, rows in zip(
                            columns, margins, rows_per_block
                        )
                    ]
                    distinct_margins, counts = _class_counts_by_margin(
                        np.concatenate(margins), positive_indices
                    )
                    buckets = np.floor(distinct_margins * buckets_per_unit)
                    for span in starmap(
                        slice,
                        pairwise(
                            [*np.flatnonzero(run_start_mask(buckets)), len(buckets)]
                        ),
                    ):
                        yield (
                            round_idx,
                            trial_no,
                            fold_idx,
                            int(buckets[span.start]),
                        ), (distinct_margins[span], counts[span])

    @staticmethod
    def ranking(histogram: Histogram) -> tuple[float, int, int]:
        """Return a margin bucket's Mann-Whitney U statistic (ties count half) and its positive and negative counts."""
        positives, negatives = histogram[1].T.astype(np.int64)
        return (
            float(positives @ (np.cumsum(negatives) - negatives / 2)),
            int(positives.sum()),
            int(negatives.sum()),
        )

    def _splits_bins(self, trial: ModelSplit) -> bool:
        return trial.settings.exact_splits and self.bins.is_mixed.any()

    @cached_property
    def _bin_starts(self) -> np.ndarray:
        return pack_pairs(self.bins.slots, self.bins.lows)

    @cached_property
    def _bins_per_slot(self) -> np.ndarray:
        return np.bincount(self.bins.slots[1:], minlength=self.width)

    def _route(self, tree: np.ndarray) -> TreeRouting:
        return TreeRouting(tree, self._bin_starts)

    def _offered(self, level: TreeLevel) -> np.ndarray:
        settings = self.trials[level.trial_no].settings
        return settings.offered_slots(
            self.width, level.round_no, int(level.tree["depth"][-1])
        )

    def _open_rows(
        self, blocks: Iterable[tuple], level: TreeLevel
    ) -> Iterator[tuple[ColumnBlock, ActiveRows]]:
        trial = self.trials[level.trial_no]
        first_active_node = level.first_open
        routing = self._route(level.tree)
        recent_routings = list(map(self._route, level.recent))
        for block in map(ColumnBlock._make, blocks):
            is_sampled = salted_hash(
                block.keys, level.round_no
            ) >> 11 < trial.settings.row_sampling * (1 << 53)
            columns = BlockColumns(block)
            rows = np.flatnonzero(
                is_sampled & np.isin(block.parts, trial.fitted, kind="sort")
            )
            nodes = columns.leaves(routing, rows) - first_active_node
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]

            labels = block.labels.take(rows)
            probabilities = logistic(
                columns.advance(
                    block.margins[level.trial_no].take(rows), recent_routings, rows
                )
            )
            weights = np.where(labels == 1, trial.settings.positive_weight, 1.0)
            grad_stats = [
                weights * (probabilities - labels),
                weights * probabilities * (1 - probabilities),
            ]
            yield block, ActiveRows(
                rows,
                nodes,
                (
                    [*grad_stats, np.abs(grad_stats[0])]
                    if self._splits_bins(trial)
                    else grad_stats
                ),
            )


def _class_counts_by_margin(
    margins: np.ndarray, positive_indices: np.ndarray
) -> Histogram:
    """Count positives and negatives per distinct margin. Most margins are rare, so counts are downcast to save space."""
    distinct_margins, totals = np.unique(margins, return_counts=True)
    positive_counts = np.bincount(
        np.searchsorted(distinct_margins, np.sort(margins.take(positive_indices))),
        minlength=len(distinct_margins),
    )
    counts = np.column_stack([positive_counts, totals - positive_counts])
    return distinct_margins, counts.astype(
        np.min_scalar_type(-1 - counts.max(initial=0))
    )
