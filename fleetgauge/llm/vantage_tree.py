"""Vantage-point trees (Yianilos, SODA 1993) for maximum inner product search within a shard.

Inner products do not satisfy the triangle inequality, so vectors are mapped onto a sphere by adding
one dimension (Bachrach et al., RecSys 2014). This reduces the problem to nearest neighbor search.

Vectors with norms far below the sphere's radius would cluster at its pole, nearly equidistant from
every query, which makes pruning ineffective. Vectors are therefore grouped into narrow bands by
norm, each with its own sphere and tree.
"""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128

# Vector norms within a band differ by less than this factor.
BAND_RATIO = 1.05

# Floating-point error bounds for a cosine and for a distance derived from a cosine.
_COSINE_ERROR = 1e-12
_DISTANCE_ERROR = 4e-6


class _Fork(NamedTuple):
    """Internal tree node. ``shells`` holds each child's min and max distance from ``vantage``."""

    vantage: np.ndarray
    shells: np.ndarray
    halves: tuple["_Fork | np.ndarray", "_Fork | np.ndarray"]


class VantageTree:
    """An index over finite, non-zero ``vectors``. Ties are broken by lowest row index."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._points = np.empty((len(vectors), vectors.shape[1] + 1))
        self._trees = []
        norms = _stable_norms(vectors)
        log_norms = np.log(norms)
        bands = (log_norms.max() - log_norms) // np.log(BAND_RATIO)
        for band in np.unique(bands):
            row_ids = np.flatnonzero(bands == band)
            radius = norms[row_ids].max()
            extra_coord = np.sqrt(1 - (norms[row_ids] / radius) ** 2)
            self._points[row_ids] = np.column_stack(
                [vectors[row_ids] / radius, extra_coord]
            )
            self._trees.append((radius, self._grow(row_ids)))

    def search(
        self,
        queries: np.ndarray,
        excluded_ranges: np.ndarray,
        k: int,
        relaxation: float,
    ) -> "Search":
        """Find the top ``k`` vectors for each query, skipping its rows in ``excluded_ranges``.

        A branch is pruned if ``relaxation`` times its distance lower bound exceeds the current
        k-th best distance. A value of 1 gives an exact search. With multiple bands the search is
        always exact, in descending norm order: a distant vector with a large norm can still rank
        in the top k, and relaxation would prune it.
        """
        effective_relaxation = relaxation if len(self._trees) == 1 else 1
        search = Search(self._vectors, self._points, queries, excluded_ranges, k)
        for radius, root in self._trees:
            query_ids = search.enter_band(radius)
            if not len(query_ids):
                break
            lower_bounds = np.zeros(len(query_ids))
            on_first_path = np.ones(len(query_ids), bool)
            search.descend(root, query_ids)
            search.backtrack(
                root, query_ids, lower_bounds, on_first_path, effective_relaxation
            )
        return search

    def _grow(self, row_ids: np.ndarray) -> _Fork | np.ndarray:
        if len(row_ids) <= LEAF_SIZE:
            return row_ids
        # Rows are sorted by distance from the parent's vantage point, so the last is the farthest.
        vantage = self._points[row_ids[-1]]
        distances = _cosine_to_euclidean(self._points[row_ids] @ vantage)
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        distance_ranges = np.array([distances[half[[0, -1]]] for half in halves])
        return _Fork(
            vantage,
            distance_ranges,
            tuple(self._grow(row_ids[half]) for half in halves),
        )


class Search:
    """Batched tree traversal that evaluates many queries with one matrix product per node.

    ``rows`` and ``scores`` hold each query's current top k, best first and padded with row -1.
    ``compared`` counts the query-vector pairs evaluated.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        points: np.ndarray,
        queries: np.ndarray,
        excluded_ranges: np.ndarray,
        k: int,
    ):
        self._vectors = vectors
        self._points = points
        self._queries = queries
        self._barred = excluded_ranges
        self._query_lengths = _stable_norms(queries)
        unit_queries = queries / self._query_lengths[:, None]
        self._lifted = np.column_stack([unit_queries, np.zeros(len(queries))])
        self.rows = np.full((len(queries), k), -1)
        self.scores = np.full((len(queries), k), -np.inf)
        self._radius = 1.0
        self.compared = 0

    def enter_band(self, radius: float) -> np.ndarray:
        """Switch to the band with this ``radius`` and return ids of queries it could improve."""
        self._radius = radius
        query_ids = np.arange(len(self._queries))
        return query_ids[self._least_cosine(query_ids) <= 1 + _COSINE_ERROR]

    def descend(self, node: _Fork | np.ndarray, query_ids: np.ndarray) -> None:
        """Route each query to its leaf to establish an initial pruning bound."""
        if not isinstance(node, _Fork):
            return self._compare(node, query_ids)
        sides = self._distances(node, query_ids) > node.shells[0, 1]
        for side, child in enumerate(node.halves):
            if (sides == side).any():
                self.descend(child, query_ids[sides == side])

    def backtrack(
        self,
        node: _Fork | np.ndarray,
        query_ids: np.ndarray,
        lower_bounds: np.ndarray,
        on_first_path: np.ndarray,
        relaxation: float,
    ) -> None:
        """Visit the remaining leaves that cannot be pruned by their distance ``lower_bounds``."""
        if not isinstance(node, _Fork):
            return self._compare(node, query_ids[~on_first_path])
        distances = self._distances(node, query_ids)
        for side, (child, (min_dist, max_dist)) in enumerate(
            zip(node.halves, node.shells)
        ):
            bounds = np.maximum(
                lower_bounds, np.maximum(min_dist - distances, distances - max_dist)
            )
            visit = (bounds - _DISTANCE_ERROR) * relaxation <= _cosine_to_euclidean(
                self._least_cosine(query_ids)
            )
            child_on_path = on_first_path & ((distances > node.shells[0, 1]) == side)
            if visit.any():
                self.backtrack(
                    child,
                    query_ids[visit],
                    bounds[visit],
                    child_on_path[visit],
                    relaxation,
                )

    def _least_cosine(self, query_ids: np.ndarray) -> np.ndarray:
        """Return the cosine needed in the current band to match each query's k-th best score."""
        return (
            self.scores[query_ids, -1] / self._query_lengths[query_ids] / self._radius
        )

    def _distances(self, node: _Fork, query_ids: np.ndarray) -> np.ndarray:
        return _cosine_to_euclidean(_rowwise_dot(self._lifted[query_ids], node.vantage))

    def _compare(self, leaf: np.ndarray, query_ids: np.ndarray) -> None:
        """Select candidates with a matrix product, then rescore them on the original vectors."""
        k = self.rows.shape[1]
        cosines = self._lifted[query_ids] @ self._points[leaf].T
        self.compared += cosines.size
        is_excluded = (leaf >= self._barred[query_ids, :1]) & (
            leaf < self._barred[query_ids, 1:]
        )
        cosines[is_excluded] = -np.inf
        thresholds = self._least_cosine(query_ids)
        if len(leaf) > k and np.isinf(thresholds).any():
            thresholds = np.maximum(
                thresholds, np.partition(cosines, -k, axis=1)[:, -k]
            )
        candidate_queries, candidate_rows = np.nonzero(
            cosines > thresholds[:, None] - _COSINE_ERROR
        )
        candidate_queries = query_ids[candidate_queries]
        candidate_rows = leaf[candidate_rows]
        if not len(candidate_queries):
            return

        updated_queries, starts, group_idx = np.unique(
            candidate_queries, return_index=True, return_inverse=True
        )
        col_idx = k + np.arange(len(candidate_queries)) - starts[group_idx]
        rows = np.full((len(updated_queries), col_idx.max() + 1), -1)
        scores = np.full(rows.shape, -np.inf)
        rows[:, :k], scores[:, :k] = (
            self.rows[updated_queries],
            self.scores[updated_queries],
        )
        rows[group_idx, col_idx] = candidate_rows
        scores[group_idx, col_idx] = _rowwise_dot(
            self._queries[candidate_queries], self._vectors[candidate_rows]
        )
        top_k = np.lexsort((rows, -scores), axis=1)[:, :k]
        self.rows[updated_queries] = np.take_along_axis(rows, top_k, axis=1)
        self.scores[updated_queries] = np.take_along_axis(scores, top_k, axis=1)


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike matmul, rounding does not depend on row position."""
    return (left * right).sum(axis=1)


def _stable_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, avoiding the overflow and underflow of a sum of squares."""
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
