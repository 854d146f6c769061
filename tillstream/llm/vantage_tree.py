"""Vantage-point tree for batched maximum inner product search over one shard of vectors.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces" (1993). The inner
product is not a metric, so vectors are scaled into the unit ball and lifted onto the unit sphere with an extra
coordinate. On the sphere, the nearest neighbour of a normalized query has the largest inner product.

Node n covers a range of the vectors, and its children 2n and 2n + 1 cover the halves that are nearer to and
farther from its vantage point. `nearest` and `farthest` bound a node's distances from its parent's vantage point.
"""

from dataclasses import dataclass

import numpy as np

# Floating-point tolerances, so rounding in a distance bound or matrix product never excludes a true neighbour.
_DISTANCE_TOLERANCE = 1e-6
_INNER_PRODUCT_TOLERANCE = 1e-12

_VANTAGE_TRIALS = 8


@dataclass(frozen=True)
class VantageTree:
    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        scaled = vectors / _norms(vectors).max()
        points = np.column_stack(
            [scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))]
        )
        n_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order = np.arange(len(ids))
        vantages = np.zeros((n_leaves, vectors.shape[1]))
        nearest = np.zeros(2 * n_leaves)
        farthest = np.zeros(2 * n_leaves)
        for node in range(1, n_leaves):
            node_range = _node_slice(node, len(ids))
            point_indices = order[node_range]
            candidates = point_indices[:: -(-len(point_indices) // _VANTAGE_TRIALS)]
            distances = _chord_distance(points[candidates] @ points[point_indices].T)
            best_candidate = distances.var(axis=1).argmax()
            vantages[node] = scaled[candidates[best_candidate]]
            order[node_range] = point_indices[
                np.argsort(distances[best_candidate], kind="stable")
            ]
            distances_by_child = np.split(
                np.sort(distances[best_candidate]),
                [_node_slice(2 * node, len(ids)).stop - node_range.start],
            )
            for child, child_distances in enumerate(distances_by_child, 2 * node):
                nearest[child], farthest[child] = (
                    child_distances[0],
                    child_distances[-1],
                )
        return cls(ids[order], vectors[order], vantages, nearest, farthest)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> "Shortlists":
        """Return each query's top `k`, pruning subtrees whose relaxed lower bound exceeds the k-th best distance.

        Lifting adds distance between a low-norm vector and any query, even one pointing in the same direction. That
        offset does not indicate a poor match, so `relaxation` only scales the part of the bound that exceeds the
        subtree's largest lift distance.
        """
        n_leaves = len(self.vantages)
        query_norms = _norms(queries)
        vector_norms = _norms(self.vectors)
        unit_queries = queries / query_norms[:, None]
        lift_distances = _chord_distance(vector_norms / vector_norms.max())
        top_k = Shortlists(
            query_ids, queries, k, ceilings=query_norms * vector_norms.max()
        )

        def scan_leaf(leaf: int, query_indices: np.ndarray) -> None:
            leaf_range = _node_slice(leaf, len(self.ids))
            top_k.offer(query_indices, self.ids[leaf_range], self.vectors[leaf_range])

        initial_leaves = self._home_leaves(unit_queries)
        for leaf in np.unique(initial_leaves).tolist():
            scan_leaf(leaf, np.flatnonzero(initial_leaves == leaf))
        stack = [(1, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_indices, lower_bounds = stack.pop()
            min_distances = lower_bounds - _DISTANCE_TOLERANCE
            excess_distances = (
                min_distances - lift_distances[_node_slice(node, len(self.ids))].max()
            ).clip(min=0)
            within_radius = min_distances + (
                relaxation - 1
            ) * excess_distances <= top_k.radii(query_indices)
            query_indices, lower_bounds = (
                query_indices[within_radius],
                lower_bounds[within_radius],
            )
            if node >= n_leaves:
                scan_leaf(node, query_indices[initial_leaves[query_indices] != node])
            elif len(query_indices):
                distances = _chord_distance(
                    unit_queries[query_indices] @ self.vantages[node]
                )
                for child in (2 * node, 2 * node + 1):
                    child_bounds = np.maximum(
                        self.nearest[child] - distances,
                        distances - self.farthest[child],
                    )
                    stack.append(
                        (child, query_indices, np.maximum(lower_bounds, child_bounds))
                    )
        return top_k

    def _home_leaves(self, unit_queries: np.ndarray) -> np.ndarray:
        """Return the leaf each query would be stored in. Scanning it first tightens the search radius early."""
        nodes = np.ones(len(unit_queries), np.int64)
        for _ in range(len(self.vantages).bit_length() - 1):
            distances = _chord_distance(
                np.einsum("ij,ij->i", unit_queries, self.vantages[nodes])
            )
            nodes = 2 * nodes + (
                2 * distances > self.farthest[2 * nodes] + self.nearest[2 * nodes + 1]
            )
        return nodes


class Shortlists:
    """Running top-k `ids` and `scores` for each query, highest score first. Unfilled slots have a score of -inf."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, ceilings: np.ndarray
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._ceilings = ceilings
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.comparisons = 0

    def radii(self, query_indices: np.ndarray) -> np.ndarray:
        return _chord_distance(
            self.scores[query_indices, -1] / self._ceilings[query_indices]
        )

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Update the top-k results of the given queries with `vectors`.

        A matrix product selects candidates, which are rescored in a fixed summation order so that identical vectors
        tie exactly.
        """
        self.comparisons += len(query_indices) * len(ids)
        is_not_self = self._query_ids[query_indices, None] != ids
        approx_scores = np.where(
            is_not_self, self._queries[query_indices] @ vectors.T, -np.inf
        )
        kth_scores = np.partition(
            np.hstack([self.scores[query_indices], approx_scores]), -self._k, axis=1
        )[:, -self._k]
        rows, columns = np.nonzero(
            is_not_self
            & (
                approx_scores
                >= (
                    kth_scores
                    - _INNER_PRODUCT_TOLERANCE * self._ceilings[query_indices]
                )[:, None]
            )
        )
        candidate_queries = query_indices[rows]
        exact_scores = np.zeros(len(rows))
        for query_components, vector_components in zip(self._queries.T, vectors.T):
            exact_scores += (
                query_components[candidate_queries] * vector_components[columns]
            )

        updated_queries = np.unique(candidate_queries)
        all_queries = np.concatenate(
            [np.repeat(updated_queries, self._k), candidate_queries]
        )
        all_ids = np.concatenate([self.ids[updated_queries].ravel(), ids[columns]])
        all_scores = np.concatenate(
            [self.scores[updated_queries].ravel(), exact_scores]
        )
        order = np.lexsort((all_ids, -all_scores, all_queries))
        top_k_indices = order[
            np.searchsorted(all_queries[order], updated_queries)[:, None]
            + np.arange(self._k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            all_ids[top_k_indices],
            all_scores[top_k_indices],
        )


def _node_slice(node: int, size: int) -> slice:
    depth = node.bit_length() - 1
    index_in_level = node - (1 << depth)
    return slice(index_in_level * size >> depth, (index_in_level + 1) * size >> depth)


def _chord_distance(inner_products: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances."""
    return np.sqrt((2 - 2 * inner_products).clip(min=0))


def _norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
