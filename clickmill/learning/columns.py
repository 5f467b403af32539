"""Columnar storage of training rows, with tree traversal and gradient aggregation per node and bin."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from clickmill.arrays import run_start_mask
from clickmill.learning.histograms import (
    Histogram,
    to_fixed_point,
    pack_pairs,
    build_histogram,
)

# Number of values aggregated per chunk, small enough to keep the intermediate arrays in the CPU cache.
_RUN_VALUES = 1 << 15

# Sparse slots are densified into a table of this many cells, or more if a single tree requires it.
_TABLE_CELLS = 1 << 23


class ColumnBlock(NamedTuple):
    """A block of rows sorted by ``keys``, the hashes of their IDs. ``margins`` has one row per trial.

    Values are stored column-major, with each slot starting at its entry in ``offsets``. In a dense block, each slot
    lists all rows in order. In a sparse block, each slot is sorted by bin and then by row, and ``owners`` holds the
    row indices.

    Each value is encoded as its bin index, usually in two bytes, which is enough to evaluate any split on a bin
    boundary. An evaluation-only row can fall below all bins of a slot, in which case its index is 0. The raw
    ``values`` are retained if a split can fall inside a bin.

    Blocks are stored in Spark as plain tuples.
    """

    keys: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray | None
    values: np.ndarray | None
    bins: np.ndarray
    margins: np.ndarray

    def span(self, slot: int) -> slice:
        return slice(self.offsets[slot], self.offsets[slot + 1])


class TreeRouting:
    """A tree's traversal arrays, precomputed once for all blocks.

    ``bin_starts`` holds each bin's slot and lower bound, packed with ``pack_pairs``.
    """

    def __init__(self, tree: np.ndarray, bin_starts: np.ndarray):
        self.left, self.slots, self.values = (
            tree[name].copy() for name in ("left", "slot", "value")
        )
        is_split = self.left != np.arange(len(tree))
        self.depth, self.asked = int(tree["depth"][-1]), set(
            self.slots[is_split].tolist()
        )
        self.thresholds = np.where(is_split, tree["threshold"], np.nan)
        self.missing_right = is_split & ~tree["missing_left"]
        first_right = np.searchsorted(
            bin_starts, pack_pairs(self.slots, tree["threshold"])
        )
        self.first_right_bins = np.where(is_split, first_right, len(bin_starts))


class BlockColumns:
    """A view of a block for tree traversal. Sparse slots are densified lazily, when a tree first splits on them."""

    def __init__(self, block: ColumnBlock):
        self._block = block
        self._held = block.bins if block.values is None else block.values
        self._starts, self._spread = block.offsets, set()
        self._table = self._held if block.owners is None else self._held[:0]

    def leaves(self, routing: TreeRouting, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row. ``rows`` must be sorted in ascending order."""
        if not routing.depth:
            return np.zeros(len(rows), int)
        row_cnt = len(self._block.keys)
        is_sparse = self._block.owners is not None
        is_binned = self._block.values is None
        if is_sparse:
            self._spread_out(routing.asked)
        starts = self._starts.take(routing.slots)
        thresholds = (
            routing.first_right_bins.astype(self._held.dtype)
            if is_binned
            else routing.thresholds
        )

        values = self._table[starts[0] : starts[0] + row_cnt]
        nodes = 0
        values = values if len(rows) == row_cnt else values.take(rows)
        for depth in range(routing.depth):
            if depth:
                values = self._table.take(starts.take(nodes) + rows)
            goes_right = values >= thresholds.take(nodes)
            if is_sparse and routing.missing_right.any():
                goes_right |= (
                    values < 0 if is_binned else np.isnan(values)
                ) & routing.missing_right.take(nodes)
            nodes = routing.left.take(nodes) + goes_right
        return nodes

    def advance(
        self, margins: np.ndarray, routings: Iterable[TreeRouting], rows: np.ndarray
    ) -> np.ndarray:
        """Add the trees' predictions to the margins one at a time, so results are bit-identical for any batching."""
        for routing in routings:
            margins = margins + routing.values.take(self.leaves(routing, rows))
        return margins

    def _spread_out(self, slots: set[int]) -> None:
        block = self._block
        row_cnt = len(self._block.keys)
        if len(self._spread | slots) * row_cnt > len(self._table):
            column_cnt = max(
                min(_TABLE_CELLS // row_cnt, len(block.offsets)), len(slots)
            )
            self._table = np.empty(column_cnt * row_cnt, self._held.dtype)
            self._starts, self._spread = np.zeros_like(block.offsets), set()
        for slot in slots - self._spread:
            self._starts[slot] = start = len(self._spread) * row_cnt
            column = self._table[start : start + row_cnt]
            span = block.span(slot)
            column.fill(-1 if block.values is None else np.nan)
            column[block.owners[span]] = self._held[span]
            self._spread.add(slot)


class ActiveRows(NamedTuple):
    """A block's sampled rows that reach a tree's deepest level, with their 0-based node indices within that level.

    ``amounts`` holds the gradients, the Hessians and, if a split can fall inside a bin, the absolute gradients.
    """

    rows: np.ndarray
    nodes: np.ndarray
    amounts: list[np.ndarray]


def build_bin_histograms(
    block: ColumnBlock,
    active: ActiveRows,
    candidate_slots: np.ndarray,
    bin_cnt: int,
    unit: float,
) -> list[Histogram]:
    """Build partial histograms of the candidate slots, keyed by ``node * bin_cnt + bin``, with node totals in bin 0.

    Every strategy sums a cell's rows in row order, so all of them give bit-identical results.
    """
    node_cnt = int(active.nodes.max(initial=0)) + 1
    node_offsets = active.nodes * bin_cnt
    if node_cnt * bin_cnt <= len(block.bins):
        return [
            _dense_histogram(block, active, candidate_slots, node_cnt, bin_cnt, unit)
        ]
    if block.owners is None:
        bin_histograms = (
            build_histogram(
                node_offsets + block.bins[block.span(slot)][active.rows],
                active.amounts,
                unit,
            )
            for slot in candidate_slots
        )
    else:
        bin_histograms = [
            _sorted_histogram(block, active, candidate_slots, node_cnt, bin_cnt, unit)
        ]
    return [build_histogram(node_offsets, active.amounts, unit), *bin_histograms]


def _dense_histogram(
    block: ColumnBlock,
    active: ActiveRows,
    candidate_slots: np.ndarray,
    node_cnt: int,
    bin_cnt: int,
    unit: float,
) -> Histogram:
    """Aggregate into a dense table of all (node, bin) cells. An extra dummy node collects the inactive rows."""
    node_offsets, grad_stats = active.nodes * bin_cnt, [
        pack_pairs(*active.amounts[:2]),
        *active.amounts[2:],
    ]
    # Hessians are non-negative, so only empty cells keep the sign bit of the initial -0.0.
    tables = [
        np.full((node_cnt + 1) * bin_cnt, -stat.dtype.type(0)) for stat in grad_stats
    ]

    def accumulate(cells: np.ndarray, columns: Iterable[np.ndarray]) -> None:
        for table, column in zip(tables, columns):
            np.add.at(table, cells, column)

    accumulate(node_offsets, grad_stats)
    if block.owners is None:
        for slot in candidate_slots:
            accumulate(
                node_offsets + block.bins[block.span(slot)].take(active.rows),
                grad_stats,
            )
    else:
        node_offsets = _scatter_to_rows(block, active, node_offsets, node_cnt * bin_cnt)
        grad_stats = [_scatter_to_rows(block, active, stat, 0) for stat in grad_stats]
        for chunk in _runs(block, candidate_slots):
            row_indices = block.owners[chunk].astype(np.intp, copy=False)
            accumulate(
                node_offsets.take(row_indices) + block.bins[chunk],
                (stat.take(row_indices) for stat in grad_stats),
            )
    cells = np.flatnonzero(tables[0].imag[: node_cnt * bin_cnt].view(np.int64) >= 0)
    packed_sums, *extra_sums = (table.take(cells) for table in tables)
    return cells, to_fixed_point(
        [packed_sums.real, packed_sums.imag, *extra_sums], unit
    )


def _sorted_histogram(
    block: ColumnBlock,
    active: ActiveRows,
    candidate_slots: np.ndarray,
    node_cnt: int,
    bin_cnt: int,
    unit: float,
) -> Histogram:
    """Aggregate by sorting. Values are already in bin order, so a stable sort on small node IDs gives cell order."""
    row_nodes = _scatter_to_rows(block, active, active.nodes, node_cnt)
    nodes = row_nodes.astype(np.min_scalar_type(node_cnt)).take(block.owners)
    for start, end in zip(
        block.offsets[np.append(0, candidate_slots + 1)],
        block.offsets[np.append(candidate_slots, -1)],
    ):
        nodes[start:end] = node_cnt
    order = np.argsort(nodes, kind="stable")[: np.count_nonzero(nodes < node_cnt)]
    row_indices = block.owners.take(order).astype(np.intp, copy=False)
    cells = (row_nodes * bin_cnt).take(row_indices)
    cells += block.bins.take(order)
    group_starts = np.flatnonzero(run_start_mask(cells))
    group_ids = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(cells))
    )
    sums = (
        np.bincount(
            group_ids, _scatter_to_rows(block, active, stat, 0).take(row_indices)
        )
        for stat in active.amounts
    )
    return cells.take(group_starts), to_fixed_point(sums, unit)


def _scatter_to_rows(
    block: ColumnBlock, active: ActiveRows, values: np.ndarray, fill_value: int
) -> np.ndarray:
    scattered = np.full(len(block.keys), fill_value, values.dtype)
    scattered[active.rows] = values
    return scattered


def _runs(block: ColumnBlock, slots: np.ndarray) -> Iterator[slice]:
    """Yield small slices covering the values of the given sorted slots. A slice can span consecutive slots."""
    first_slots = slots[np.diff(slots, prepend=-2) != 1]
    last_slots = slots[np.diff(slots, append=-2) != 1]
    for start, end in zip(
        block.offsets[first_slots].tolist(), block.offsets[last_slots + 1].tolist()
    ):
        for chunk_start in range(start, end, _RUN_VALUES):
            yield slice(chunk_start, min(chunk_start + _RUN_VALUES, end))
