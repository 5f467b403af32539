"""KD-tree for maximum inner product search over a task's shard of integer vectors."""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Sentinel for a score that overflows 64 bits; negated for negative overflow.
OVERFLOW = np.iinfo(np.int64).max

# Caps the frontier's memory use, since each queued node stores a bound for every query in the traversal.
_QUERIES_PER_TRAVERSAL = 2048


class Node(NamedTuple):
    """A tree node: its bounding box (upper corner first) and either row indices (leaf) or two children."""

    box: np.ndarray
    rows: np.ndarray | None
    children: tuple


def build(points: np.ndarray, row_indices: np.ndarray, leaf_size: int) -> Node:
    """Build a tree by recursively splitting the rows at the median of their widest axis until they fit in a leaf."""
    node_points = points[row_indices]
    upper = node_points.max(axis=0)
    lower = node_points.min(axis=0)
    box = np.concatenate([upper, lower]).astype(float)
    if len(row_indices) <= leaf_size:
        return Node(box, row_indices, ())
    mid = len(row_indices) // 2
    halves = np.split(
        row_indices[np.argpartition(node_points[:, np.argmax(upper - lower)], mid)],
        [mid],
    )
    return Node(box, None, tuple(build(points, half, leaf_size) for half in halves))


class Cuts(NamedTuple):
    """Top-level KD-tree splits. Node n (1-based) routes a point to 2n + 1 if it is >= the split value, else to 2n."""

    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def at_medians(cls, points: np.ndarray, depth: int) -> "Cuts":
        (axes, values), pending = np.zeros((2, 1 << depth), np.int64), {1: points}
        for node in range(1, 1 << depth):
            if len(node_points := pending.pop(node)):
                axes[node] = np.argmax(np.ptp(node_points.astype(float), axis=0))
                values[node] = np.sort(node_points[:, axes[node]])[
                    len(node_points) // 2
                ]
            goes_right = node_points[:, axes[node]] >= values[node]
            pending[2 * node], pending[2 * node + 1] = (
                node_points[~goes_right],
                node_points[goes_right],
            )
        return cls(axes, values)

    def cells(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        row_indices = np.arange(len(points))
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (
                points[row_indices, self.axes[nodes]] >= self.values[nodes]
            )
        return nodes


def bounding_box(points: np.ndarray) -> np.ndarray:
    """Return the upper and lower corners of the points' bounding box, followed by their maximum L2 norm."""
    points = points.astype(float)
    return np.concatenate(
        [points.max(axis=0), points.min(axis=0), [np.linalg.norm(points, axis=1).max()]]
    )


def score_upper_bounds(queries: np.ndarray, bounding_boxes: np.ndarray) -> np.ndarray:
    """Return an upper bound on the score for each query and ``bounding_box``, allowing for rounding error."""
    queries = queries.astype(float)
    corners = bounding_boxes[:, :-1]
    box_bounds = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]) @ corners.T
    norm_bounds = np.outer(np.linalg.norm(queries, axis=1), bounding_boxes[:, -1])
    return np.maximum(
        np.minimum(box_bounds, norm_bounds) + 1e-9 * norm_bounds, NO_SCORE
    )


class TopKResult(NamedTuple):
    """Each query's top scores (padded with ``NO_SCORE``) and their ids, plus the total number of scores computed."""

    scores: np.ndarray
    ids: np.ndarray
    comparisons: int


def search(
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    exclude_ids: np.ndarray | None,
    min_scores: np.ndarray,
    k: int,
    leaf_size: int,
) -> TopKResult:
    """Return each query's top ``k`` points that reach its minimum score, breaking ties by smaller id.

    The tree is built once, and batches of queries traverse it together in best-first order. A query prunes a node if
    no point in its bounding box can reach the query's minimum score, which is raised to its k-th best score so far.
    """
    score_bound = (
        np.abs(points, dtype=float).max()
        * np.abs(queries, dtype=float).max()
        * points.shape[1]
    )
    # Doubles multiply faster and are exact while every sum stays below 2**53. Beyond that, bounds need an error margin.
    dtype, margin = (
        (float, 0.0)
        if score_bound < 2**53
        else (np.int64 if score_bound < 2**62 else object, score_bound * 1e-12)
    )
    tree = _KDTree(
        build(points, np.arange(len(points)), leaf_size),
        points.astype(dtype),
        ids,
        margin,
    )

    batches = (
        slice(start, start + _QUERIES_PER_TRAVERSAL)
        for start in range(0, len(queries), _QUERIES_PER_TRAVERSAL)
    )
    results = (
        _search_tree(
            tree,
            queries[batch],
            None if exclude_ids is None else exclude_ids[batch],
            min_scores[batch],
            k,
        )
        for batch in batches
    )
    best_scores, best_ids, comparisons = zip(*results)
    return TopKResult(np.vstack(best_scores), np.vstack(best_ids), sum(comparisons))


class _KDTree(NamedTuple):
    root: Node
    points: np.ndarray
    ids: np.ndarray
    margin: float


def _search_tree(
    tree: _KDTree,
    queries: np.ndarray,
    exclude_ids: np.ndarray | None,
    min_scores: np.ndarray,
    k: int,
) -> TopKResult:
    root, points, ids, margin = tree
    sign_split_queries = np.hstack(
        [np.maximum(queries, 0), np.minimum(queries, 0)]
    ).astype(float)
    queries = queries.astype(points.dtype)
    min_scores = min_scores.copy()

    best_scores = np.full((len(queries), k), NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    tiebreaker, comparisons = count(), 0
    frontier = [
        (
            0.0,
            next(tiebreaker),
            root,
            np.arange(len(queries)),
            sign_split_queries @ root.box + margin,
        )
    ]
    while frontier:
        *_, node, active, bounds = heapq.heappop(frontier)
        active = active[np.maximum(bounds, NO_SCORE) >= min_scores[active]]
        if not len(active):
            continue
        if node.children:
            boxes = np.stack([child.box for child in node.children])
            for child, bounds in zip(
                node.children, boxes @ sign_split_queries[active].T + margin
            ):
                heapq.heappush(
                    frontier, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
            continue

        scores = points[node.rows] @ queries[active].T
        if scores.dtype == object:
            scores = scores.clip(-OVERFLOW, OVERFLOW)
        comparisons += scores.size
        has_candidate = scores.max(axis=0).astype(np.int64) >= min_scores[active]
        active = active[has_candidate]
        scores = scores.T[has_candidate].astype(np.int64)
        if exclude_ids is not None:
            scores[exclude_ids[active, None] == ids[node.rows]] = NO_SCORE
        all_ids = np.hstack(
            [best_ids[active], np.broadcast_to(ids[node.rows], scores.shape)]
        )
        all_scores = np.hstack(
            [
                best_scores[active],
                np.where(scores >= min_scores[active, None], scores, NO_SCORE),
            ]
        )
        order = np.lexsort((all_ids, ~all_scores))[:, :k]
        best_ids[active], best_scores[active] = (
            np.take_along_axis(values, order, 1) for values in (all_ids, all_scores)
        )
        min_scores[active] = np.maximum(min_scores[active], best_scores[active, -1])
    return TopKResult(best_scores, best_ids, comparisons)
