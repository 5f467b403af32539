"""Nearest-neighbour codebook search by slicing (Nene and Nayar, 1997), with candidate sets stored as bitmasks.

Entries are sorted along each dimension, and each position stores a prefix mask of all preceding entries. The entries
within a radius of a coordinate are then the difference of two prefix masks, and those inside the hypercube around a
point are the AND across its dimensions. Distances are computed only for these candidates.
"""

import math
from typing import NamedTuple

import numpy as np

_MASK_BITS = 64


class NearestEntries(NamedTuple):
    """Each point's nearest entry and squared distance to it, and the total number of distance computations."""

    entries: np.ndarray
    distances: np.ndarray
    comparisons: int


def _search_radius(squared_distances: np.ndarray) -> np.ndarray:
    """Return an integer upper bound on the per-dimension difference for each squared distance."""
    if squared_distances.dtype == object:
        return np.frompyfunc(math.isqrt, 1, 1)(squared_distances)
    return np.sqrt(squared_distances).astype(np.int64) + 1


class SlicedCodebook:
    """Index over integer ``entries[entry, dimension]``. Points must share its dtype, which must fit any distance."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        entry_ids = np.arange(len(entries))
        sort_order = np.argsort(entries.T, axis=1, kind="stable")
        self._coordinates = np.take_along_axis(entries.T, sort_order, axis=1)

        self._bits = np.zeros(
            (len(entries), math.ceil(len(entries) / _MASK_BITS)), np.uint64
        )
        self._bits[entry_ids, entry_ids // _MASK_BITS] = np.uint64(1) << (
            entry_ids % _MASK_BITS
        ).astype(np.uint64)
        self._before = np.pad(
            np.bitwise_or.accumulate(self._bits[sort_order], axis=1),
            ((0, 0), (1, 0), (0, 0)),
        )

        # Start from the median nearest-neighbour distance between entries: a point is usually about that close to one.
        nn_distances = np.sort(
            [np.sort(((entries - entry) ** 2).sum(axis=1))[:2] for entry in entries],
            axis=0,
        )
        self._first_radius = _search_radius(nn_distances[len(nn_distances) // 2])[-1]

    def candidates(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return, for each point, a bitmask of the entries within its radius in every dimension."""
        masks = np.tile(self._before[0, -1], (len(points), 1))
        for coordinates, prefix_masks, values in zip(
            self._coordinates, self._before, points.T
        ):
            low = np.searchsorted(coordinates, values - radii, "left")
            high = np.searchsorted(coordinates, values + radii, "right")
            masks &= prefix_masks[high] ^ prefix_masks[low]
        return masks

    def nearest(self, points: np.ndarray) -> NearestEntries:
        """Find the exact nearest entry for each point, breaking ties by lowest index.

        A point's search ends once its hypercube contains the ball whose radius is the distance to its best candidate.
        Until then the hypercube is expanded to enclose that ball, or doubled while it has no candidates.
        """
        best_ids = np.full(len(points), -1)
        best_distances = np.zeros(len(points), points.dtype)
        comparisons = 0
        pending = np.arange(len(points))
        radii = np.full(len(points), self._first_radius, points.dtype)
        visited = np.zeros((len(points), self._bits.shape[1]), np.uint64)
        while len(pending):
            masks = self.candidates(points[pending], radii)
            unvisited = masks & ~visited
            for entry_id, (entry, bits) in enumerate(zip(self._entries, self._bits)):
                rows = pending[(unvisited[:, entry_id // _MASK_BITS] & bits.max()) != 0]
                distances = ((points[rows] - entry) ** 2).sum(axis=1)
                prev_distances = best_distances[rows]
                prev_ids = best_ids[rows]
                is_better = (
                    (prev_ids < 0)
                    | (distances < prev_distances)
                    | (distances == prev_distances) & (entry_id < prev_ids)
                )
                best_ids[rows[is_better]], best_distances[rows[is_better]] = (
                    entry_id,
                    distances[is_better],
                )
                comparisons += len(rows)
            required_radii = np.where(
                best_ids[pending] < 0,
                2 * radii + 1,
                _search_radius(best_distances[pending]),
            )
            needs_expansion = required_radii > radii
            pending = pending[needs_expansion]
            radii = required_radii[needs_expansion]
            visited = masks[needs_expansion]
        return NearestEntries(best_ids, best_distances, comparisons)
