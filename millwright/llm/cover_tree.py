"""Exact maximum inner product search between two blocks of vectors, using dual cover trees (Curtin and Ram, 2014)."""

import numpy as np

from millwright.llm.arrays import lengths_to_offsets, concat_ranges

# Each level's covering radius is its parent's divided by this. Bases below 2 give better trees in high dimensions.
_BASE = 1.3

# Bounds are widened by this fraction of the largest product, so that rounding never prunes a tie.
_EPSILON = 1e-9

_POINTS_PER_SCAN = 512


class CoverTree:
    """Node ``n`` covers the points ``order[start[n]:start[n] + size[n]]`` within ``radius[n]`` of its centre.

    A centre is one of the points, and also the centre of its node's first child. The children's centres
    cover the node at the next smaller radius, and are separated by more than that radius. Nodes with at
    most ``leaf_size`` points, or with only identical points, are leaves.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.order = np.arange(len(points))
        nodes = [(0, 0, len(points))]
        radii = []
        children = []
        for centre, start, size in nodes:
            members = self.order[start : start + size]
            node_points = points[members]
            min_distances = np.linalg.norm(node_points - points[centre], axis=1)
            radii.append(min_distances.max())
            if size <= leaf_size or not 0 < radii[-1] < np.inf:
                children.append((0, 0))
                continue
            centres = [centre]
            assignments = np.zeros(size, np.int64)
            while min_distances[farthest := min_distances.argmax()] > radii[-1] / _BASE:
                distances = np.linalg.norm(node_points - node_points[farthest], axis=1)
                assignments[distances < min_distances] = len(centres)
                min_distances = np.minimum(min_distances, distances)
                centres.append(members[farthest])
            members[:] = members[np.argsort(assignments, kind="stable")]
            sizes = np.bincount(assignments)
            children.append((len(nodes), len(centres)))
            nodes += zip(centres, start + lengths_to_offsets(sizes), sizes)
        centres, self.start, self.size = np.array(nodes).T
        self.first_child, self.n_children = np.array(children).T
        self.centre = points[centres]
        self.radius = np.array(radii)
        self.norm = np.linalg.norm(self.centre, axis=1)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])


class DualTreeSearch:
    """Finds each query's top ``k`` inner products (``scores``) and the matching point indices (``found``).

    Ties go to the lower point index, and a query skips points with its own id. Unfilled result slots
    score negative infinity. ``scored`` counts the query-point products computed after pruning.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        points: np.ndarray,
        ids: np.ndarray,
        k: int,
        leaf_size: int,
    ) -> None:
        self._queries = queries
        self._query_ids = query_ids
        self._points = points
        self._ids = ids
        self._k = k
        self._groups = CoverTree(queries, leaf_size)
        self._tree = CoverTree(points, leaf_size)
        # This many points leave every query at least k candidates after excluding its own id.
        self._enough = k + np.unique(ids, return_counts=True)[1].max()
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.zeros((len(queries), k), np.int64)
        self.scored = 0

        stack = [(0, np.zeros(1, np.int64), -np.inf)]
        while stack:
            query_node, nodes, lower_bound = stack.pop()
            nodes, lower_bound = self._descend(query_node, nodes, lower_bound)
            if self._groups.n_children[query_node]:
                stack += [
                    (child, nodes, lower_bound)
                    for child in self._groups.children(np.array([query_node]))
                ]
            else:
                members = self._groups.members(np.array([query_node]))
                for start in range(0, len(members), leaf_size):
                    self._scan(members[start : start + leaf_size], nodes)

    def _descend(
        self, query_node: int, nodes: np.ndarray, lower_bound: float
    ) -> tuple[np.ndarray, float]:
        """Expand data nodes down to the query node's radius, pruning those that can't reach ``lower_bound``.

        The bound applies to the k-th best score of every query under the query node.
        """
        query_tree, tree = self._groups, self._tree
        radius = query_tree.radius[query_node]
        norm = query_tree.norm[query_node]
        while True:
            centre_scores = tree.centre[nodes] @ query_tree.centre[query_node]
            tolerance = (
                _EPSILON * (norm + radius) * (tree.norm[nodes] + tree.radius[nodes])
            )
            margin = radius * tree.norm[nodes] + tolerance
            upper_bounds = centre_scores + margin + tree.radius[nodes] * (norm + radius)
            if len(nodes) >= self._enough:
                lower_bound = max(
                    lower_bound,
                    np.partition(centre_scores - margin, -self._enough)[-self._enough],
                )
            nodes = nodes[~(upper_bounds < lower_bound)]
            expand = (tree.n_children[nodes] > 0) & (
                (tree.radius[nodes] > radius) | (query_tree.n_children[query_node] == 0)
            )
            if not expand.any():
                return nodes, lower_bound
            nodes = np.concatenate([nodes[~expand], tree.children(nodes[expand])])

    def _scan(self, queries: np.ndarray, leaves: np.ndarray) -> None:
        """Score leaves in descending order of upper bound, skipping queries whose k-th score they can't reach."""
        tree, vectors = self._tree, self._queries[queries]
        padded_radii = tree.radius[leaves] + _EPSILON * (
            tree.norm[leaves] + tree.radius[leaves]
        )
        upper_bounds = vectors @ tree.centre[leaves].T + np.outer(
            np.linalg.norm(vectors, axis=1), padded_radii
        )
        pending = np.argsort(-upper_bounds.max(axis=0), kind="stable")
        while len(pending):
            batch_size = (
                np.searchsorted(np.cumsum(tree.size[leaves[pending]]), _POINTS_PER_SCAN)
                + 1
            )
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            is_pruned = (upper_bounds[:, batch] < self.scores[queries, -1:]).all(axis=1)
            self._merge(queries[~is_pruned], tree.members(leaves[batch]))
            pending = pending[
                ~(upper_bounds[:, pending] < self.scores[queries, -1:]).all(axis=0)
            ]

    def _merge(self, queries: np.ndarray, points: np.ndarray) -> None:
        products = self._queries[queries] @ self._points[points].T
        self.scored += products.size
        products[
            (self._query_ids[queries, None] == self._ids[points]) | np.isnan(products)
        ] = -np.inf
        scores = np.hstack([self.scores[queries], products])
        candidates = np.hstack(
            [self.found[queries], np.broadcast_to(points, products.shape)]
        )
        rows, columns = np.nonzero(
            scores >= np.partition(scores, -self._k, axis=1)[:, [-self._k]]
        )
        scores = scores[rows, columns]
        candidates = candidates[rows, columns]
        order = np.lexsort((candidates, -scores, rows))
        top_k = order[
            np.searchsorted(rows, np.arange(len(queries)))[:, None] + np.arange(self._k)
        ]
        self.scores[queries], self.found[queries] = scores[top_k], candidates[top_k]
