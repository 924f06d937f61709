"""A forest of random-projection trees over the vectors of one shard.

Vectors are scaled into the unit ball and augmented with a coordinate that puts them on the unit
sphere. Queries use zero for that coordinate, so the nearest points have the largest inner product.
Each node projects its points onto the line through two random points and splits at the median.
Trees are therefore complete, and node i has children 2i and 2i + 1.
"""

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np

from squadlake.llm.arrays import lengths_to_offsets, concat_ranges

# Relative tolerance, well above the floating-point error from reordering a dot product's terms.
_ROUNDING_TOLERANCE = 1e-9
# Queries per batched matrix product, and the average uses per point required to enable batching.
_QUERIES_PER_PRODUCT, _MIN_USES_PER_POINT = 32, 3


class Forest(NamedTuple):
    """Duplicate vectors share a point, with ids ``ids[id_bounds[point]:id_bounds[point + 1]]``."""

    points: np.ndarray
    extent: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    normals: np.ndarray
    offsets: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> "Forest":
        points, point_indices, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        augmented = _project_to_sphere(points)
        n_leaves = 1 << ((len(points) - 1) // leaf_size).bit_length()
        normals = np.zeros((n_trees, n_leaves, points.shape[1]), np.float32)
        offsets = np.zeros((n_trees, n_leaves))
        members = np.tile(np.arange(len(points), dtype=np.int32), (n_trees, 1))
        for tree in range(n_trees):
            for node in range(1, n_leaves):
                node_members = members[tree, _get_node_slice(node, len(points))]
                normal = _choose_split_direction(
                    augmented[rng.choice(node_members, 2, replace=False)], rng
                )
                projections = augmented.take(node_members, axis=0) @ normal
                order = np.argsort(projections, kind="stable")
                node_members[:] = node_members[order]
                left_slice = _get_node_slice(2 * node, len(points))
                n_left = left_slice.stop - left_slice.start
                normals[tree, node] = normal[:-1]
                offsets[tree, node] = (
                    projections[order[n_left - 1]] + projections[order[n_left]]
                ) / 2
        sorted_ids = ids[np.lexsort([ids, point_indices])]
        extent = np.abs(points).max(axis=0)
        return cls(
            points,
            extent,
            sorted_ids,
            lengths_to_offsets(counts),
            normals,
            offsets,
            members,
        )

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yields the point indices of every leaf across all trees, in best-first order.

        A single priority queue holds the unexplored branches of all trees, ordered by the query's
        total margin on the wrong side of the splits leading to each branch.
        """
        (n_trees, n_leaves), n_points = self.offsets.shape, len(self.points)
        # One matrix product over all nodes is cheaper than a separate call per visited node.
        all_margins = (
            self.normals @ _normalise_vector(query).astype(np.float32) - self.offsets
        )
        trees = list(zip(map(memoryview, all_margins), self.members))
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heappop(queue)
            margins, members = trees[tree]
            while node < n_leaves:
                margin = margins[node]
                node *= 2
                if margin > 0.0:
                    heappush(queue, (cost + margin, tree, node))
                    node += 1
                else:
                    heappush(queue, (cost - margin, tree, node + 1))
            leaf = node - n_leaves
            yield members[
                leaf * n_points // n_leaves : (leaf + 1) * n_points // n_leaves
            ]

    def candidates(self, query: np.ndarray, n_leaves: int, n_points: int) -> np.ndarray:
        """Returns point indices from the best ``n_leaves`` leaves, or more to reach ``n_points``."""
        seen = np.zeros(len(self.points), bool)
        leaves = self.leaves(query)
        seen[np.concatenate(list(islice(leaves, n_leaves)))] = True
        while np.count_nonzero(seen) < min(n_points, len(seen)):
            seen[next(leaves)] = True
        return np.flatnonzero(seen)

    def leaves_for_recall(self, probes: np.ndarray, k: int, recall: float) -> int:
        """Returns the leaf count needed to reach ``recall`` on the probes' exact top ``k``."""
        leaf_ranks = []
        for probe in probes:
            missing = set(_find_k_smallest_indices(-(self.points @ probe), k).tolist())
            for n_leaves, leaf in enumerate(self.leaves(probe), 1):
                found = missing.intersection(leaf.tolist())
                leaf_ranks += [n_leaves] * len(found)
                missing -= found
                if not missing:
                    break
        return int(np.quantile(leaf_ranks, recall, method="higher"))

    def rerank_all(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        get_candidates: Callable[[np.ndarray], np.ndarray],
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yields the `rerank` result for each query's candidates.

        Copying a point costs far more than multiplying it, so queries with overlapping candidates
        share one matrix product. The product and candidates use no more memory than the points.
        """
        n_points, dimensions = self.points.shape

        def rerank_batch(
            batch: np.ndarray, ids: np.ndarray
        ) -> list[tuple[np.ndarray, np.ndarray]]:
            candidates = [get_candidates(query) for query in batch]
            has_high_overlap = (
                sum(map(len, candidates)) >= _MIN_USES_PER_POINT * n_points
            )
            products = batch @ self.points.T if has_high_overlap else repeat(None)
            return [
                self.rerank(query, query_id, indices, k, product)
                for query, query_id, indices, product in zip(
                    batch, ids, candidates, products
                )
            ]

        step = min(_QUERIES_PER_PRODUCT, max(dimensions // 2, 1))
        for start in range(0, len(queries), step):
            yield from rerank_batch(
                queries[start : start + step], query_ids[start : start + step]
            )

    def rerank(
        self,
        query: np.ndarray,
        query_id: int,
        candidates: np.ndarray,
        k: int,
        product: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Returns the ids and exact scores of the top ``k`` candidate rows, excluding ``query_id``.

        ``product`` is an optional precomputed ``points @ query``, with any summation order.
        """
        if len(candidates) > k + 1:
            if product is None:
                approx_scores = self.points.take(candidates, axis=0) @ query
            else:
                approx_scores = product.take(candidates)
            threshold = np.partition(approx_scores, -k - 1)[
                -k - 1
            ] - _ROUNDING_TOLERANCE * (self.extent @ np.abs(query))
            candidates = candidates[~(approx_scores < threshold)]
        # Sum from left to right so that equal vectors get identical scores in every shard.
        exact_scores = np.cumsum(self.points[candidates] * query, axis=1)[:, -1]
        starts = self.id_bounds[candidates]
        counts = np.minimum(self.id_bounds[candidates + 1] - starts, k + 1)
        ids = self.ids[concat_ranges(starts, counts)]
        scores = np.repeat(exact_scores, counts)
        order = np.lexsort([ids, -scores])
        top_k = order[ids[order] != query_id][:k]
        return ids[top_k], scores[top_k]


def _get_node_slice(node: int, n_points: int) -> slice:
    """Returns the slice of a tree's members array that holds the node's points."""
    depth = node.bit_length() - 1
    position = node - (1 << depth)
    return slice(position * n_points >> depth, (position + 1) * n_points >> depth)


def _find_k_smallest_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Returns indices of the ``k`` smallest values without a full sort, breaking ties by index."""
    kth = min(k, len(values)) - 1
    candidates = np.flatnonzero(~(values > np.partition(values, kth)[kth]))
    return candidates[np.argsort(values[candidates], kind="stable")[:k]]


def _project_to_sphere(points: np.ndarray) -> np.ndarray:
    scaled = points / np.abs(points).max()
    sq_norms = np.square(scaled).sum(axis=1)
    augmented = np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)]) / np.sqrt(
        sq_norms.max()
    )
    return augmented.astype(np.float32)


def _choose_split_direction(
    endpoints: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    direction = endpoints[0] - endpoints[1]
    return _normalise_vector(
        direction
        if direction.any()
        else rng.standard_normal(len(direction), np.float32)
    )


def _normalise_vector(vector: np.ndarray) -> np.ndarray:
    scaled = vector / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)
