"""Decision trees stored as node arrays, and vectorized prediction over sparse rows."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from clickmill.arrays import lengths_to_offsets, ranges

# Nodes are stored in level order. Values below the threshold go to node ``left`` and the rest to ``left + 1``; a leaf's
# ``left`` is its own index. ``weight`` is the Hessian sum of the node's training rows.
NODE_DTYPE = np.dtype(
    [
        ("depth", int),
        ("left", int),
        ("slot", int),
        ("threshold", float),
        ("missing_left", bool),
        ("gain", float),
        ("value", float),
        ("weight", float),
    ]
)

# Rows are converted to a dense matrix if it has at most this many cells per stored value.
_CELLS_PER_VALUE = 4

# Sparser rows are also densified, in chunks of this many cells, when they traverse at least this many tree levels.
_TABLE_CELLS, _LEVELS_WORTH_A_TABLE = 1 << 21, 24


def is_split(tree: np.ndarray) -> np.ndarray:
    return tree["left"] != np.arange(len(tree))


def trees_from_lists(trees: Iterable[list]) -> list[np.ndarray]:
    """Rebuild node arrays from ``tree.tolist()`` output after a JSON round trip."""
    return [np.array(list(map(tuple, nodes)), NODE_DTYPE) for nodes in trees]


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def flatten_sparse_rows(
    slots: pa.Array, values: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert two list columns to CSR row offsets, slots and values, dropping null and NaN values."""
    flat_values = values.flatten().to_numpy(zero_copy_only=False)
    is_present = ~np.isnan(flat_values)
    offsets = lengths_to_offsets(is_present)[
        lengths_to_offsets(values.value_lengths().fill_null(0).to_numpy())
    ]
    return offsets, slots.flatten().to_numpy()[is_present], flat_values[is_present]


def is_sparse(cell_cnt: int, value_cnt: int) -> bool:
    return cell_cnt > _CELLS_PER_VALUE * value_cnt


class SparseFeatures:
    """Sparse feature rows prepared for tree traversal. Each row's slots must be ascending and below ``width``."""

    def __init__(
        self, offsets: np.ndarray, slots: np.ndarray, values: np.ndarray, width: int
    ):
        self._width = width
        self._cells = None
        self._values = values
        if (cell_cnt := width * (len(offsets) - 1)) == len(values):
            return
        cells = np.repeat(np.arange(len(offsets) - 1) * width, np.diff(offsets)) + slots
        if not is_sparse(cell_cnt, len(values)):
            self._values = np.full(cell_cnt, np.nan)
            self._values[cells] = values
        else:
            self._cells = np.append(cells, cell_cnt)
            self._values = np.append(values, np.nan)
            self._offsets, self._slots = offsets, slots

    def _at(self, rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
        cells = rows * self._width + slots
        if self._cells is None:
            return self._values[cells]
        positions = np.searchsorted(self._cells, cells)
        return np.where(
            self._cells[positions] == cells, self._values[positions], np.nan
        )

    def leaves(self, tree: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        splits = is_split(tree)
        thresholds = np.where(splits, tree["threshold"], np.nan)
        missing_right = splits & ~tree["missing_left"]
        nodes = np.zeros(1, int)
        for _ in range(tree["depth"][-1]):
            values = self._at(rows, tree["slot"][nodes])
            nodes = tree["left"][nodes] + (
                (values >= thresholds[nodes]) | np.isnan(values) & missing_right[nodes]
            )
        return np.broadcast_to(nodes, rows.shape)

    def advance(
        self, margins: np.ndarray, trees: Sequence[np.ndarray], rows: np.ndarray
    ) -> np.ndarray:
        """Return the margins plus the trees' predictions, added one by one so rounding is independent of batching."""
        if (
            self._cells is not None
            and sum(tree["depth"][-1] for tree in trees) >= _LEVELS_WORTH_A_TABLE
        ):
            return self._advance_in_tables(margins, trees, rows)
        for tree in trees:
            margins = margins + tree["value"][self.leaves(tree, rows)]
        return margins

    def _advance_in_tables(
        self, margins: np.ndarray, trees: Sequence[np.ndarray], rows: np.ndarray
    ) -> np.ndarray:
        """Update margins in dense chunks, with one column per slot the trees use and a last one for all other slots."""
        used_slots = np.unique(np.concatenate([tree["slot"] for tree in trees]))
        slot_to_col = np.full(self._width, len(used_slots))
        width = len(used_slots) + 1
        slot_to_col[used_slots] = np.arange(len(used_slots))
        margins, trees = margins.copy(), [tree.copy() for tree in trees]
        for tree in trees:
            tree["slot"] = slot_to_col[tree["slot"]]

        chunk_size = max(_TABLE_CELLS // width, 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            starts = self._offsets[rows[chunk]]
            local_rows = np.arange(len(rows[chunk]))
            entries = ranges(starts, lengths := self._offsets[rows[chunk] + 1] - starts)
            dense = np.full(len(local_rows) * width, np.nan)
            dense[
                np.repeat(local_rows * width, lengths)
                + slot_to_col[self._slots[entries]]
            ] = self._values[entries]
            chunk_features = SparseFeatures(
                np.arange(len(local_rows) + 1) * width, np.empty(0, int), dense, width
            )
            margins[chunk] = chunk_features.advance(margins[chunk], trees, local_rows)
        return margins
