"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search under Euclidean distance."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128

# Relative tolerance that widens distance bounds, so that floating-point rounding never prunes a tie.
_DISTANCE_TOLERANCE = 1e-9


class Node(NamedTuple):
    """A tree node. Leaves set only `rows`; otherwise `shells` holds each child's (min, max) distance to `vantage`."""

    rows: np.ndarray | None = None
    vantage: np.ndarray | None = None
    children: tuple[Node, ...] = ()
    shells: tuple[tuple[float, float], ...] = ()


class VantageTree:
    """An index over `points`, one row per unique id in `ids`. `compared` counts query-point comparisons in leaves."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        self._ids = ids
        self._points = points
        self._leaf_size = leaf_size
        self._root = self._build(np.argsort(ids))
        self.compared = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, approx_factor: float
    ) -> dict[str, np.ndarray]:
        """Return `query_id`, `vec_id` and `score` for each query's `k` nearest neighbours, excluding its own id.

        A subtree is pruned when its triangle-inequality lower bound exceeds the current k-th best distance divided by
        `approx_factor`. A factor of 1 is exact; otherwise each distance is at most `approx_factor` times the true one.
        """
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        best_dists = np.full((len(queries), k), np.inf)
        initial_leaf = np.zeros(len(queries), np.int64)

        def scan_leaf(leaf: Node, active: np.ndarray) -> None:
            self.compared += len(active) * len(leaf.rows)
            query_idx, rows = _find_candidates_in_radius(
                queries[active], self._points[leaf.rows], best_dists[active, -1]
            )
            query_idx = active[query_idx]
            rows = leaf.rows[rows]
            not_self = query_ids[query_idx] != self._ids[rows]
            query_idx = query_idx[not_self]
            rows = rows[not_self]
            _merge_top_k(
                best_ids,
                best_dists,
                query_idx,
                self._ids[rows],
                _distances(queries[query_idx], self._points[rows]),
            )

        def descend_to_leaf(node: Node, active: np.ndarray) -> None:
            if node.rows is not None:
                initial_leaf[active] = node.rows[0]
                scan_leaf(node, active)
            elif len(active):
                inside = _distances(queries[active], node.vantage) <= node.shells[0][1]
                descend_to_leaf(node.children[0], active[inside])
                descend_to_leaf(node.children[1], active[~inside])

        def search_subtree(node: Node, active: np.ndarray) -> None:
            if node.rows is not None:
                scan_leaf(node, active[initial_leaf[active] != node.rows[0]])
            elif len(active):
                dists = _distances(queries[active], node.vantage)
                for child, (inner, outer) in zip(
                    node.children, node.shells, strict=True
                ):
                    lower_bound = np.maximum(
                        inner - dists, dists - outer
                    ) - _DISTANCE_TOLERANCE * (dists + outer)
                    search_subtree(
                        child,
                        active[~(approx_factor * lower_bound > best_dists[active, -1])],
                    )

        # Scan each query's own leaf first to get an initial pruning radius.
        descend_to_leaf(self._root, np.arange(len(queries)))
        search_subtree(self._root, np.arange(len(queries)))
        found = np.isfinite(best_dists)
        return {
            "query_id": query_ids[np.nonzero(found)[0]],
            "vec_id": best_ids[found],
            "score": best_dists[found],
        }

    def _build(self, rows: np.ndarray) -> Node:
        """Build a subtree, splitting by distance rank rather than value to stay balanced with duplicate points."""
        if len(rows) <= self._leaf_size:
            return Node(rows)
        points = self._points[rows]
        vantage = points[np.argmax(_distances(points, points[0]))].copy()
        dists = _distances(points, vantage)
        halves = np.array_split(np.argsort(dists, kind="stable"), 2)
        children = tuple(self._build(rows[half]) for half in halves)
        return Node(
            None,
            vantage,
            children,
            tuple((dists[half[0]], dists[half[-1]]) for half in halves),
        )


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diffs = left - right
    return np.sqrt((diffs * diffs).sum(axis=1))


def _find_candidates_in_radius(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the (query, point) index pairs that may be within the query's radius, using one matrix product."""
    sq_norm_sums = (queries * queries).sum(axis=1)[:, None] + (points * points).sum(
        axis=1
    )
    return np.nonzero(
        ~(
            (1 - _DISTANCE_TOLERANCE) * sq_norm_sums - 2 * queries @ points.T
            > radii[:, None] ** 2
        )
    )


def _merge_top_k(
    best_ids: np.ndarray,
    best_dists: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    dists: np.ndarray,
) -> None:
    """Merge candidates in place into the sorted top-k rows given by `query_idx`. Break ties by smaller id."""
    k = best_dists.shape[1]
    affected = np.unique(query_idx)
    query_idx = np.concatenate([np.repeat(affected, k), query_idx])
    ids = np.concatenate([best_ids[affected].ravel(), ids])
    dists = np.concatenate([best_dists[affected].ravel(), dists])
    order = np.lexsort((ids, dists, query_idx))
    top_k = order[np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)]
    best_ids[affected], best_dists[affected] = ids[top_k], dists[top_k]
