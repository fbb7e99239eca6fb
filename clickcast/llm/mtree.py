"""An M-tree for best-first maximum inner product search over one bounded block of vectors.

Based on Ciaccia, Patella and Zezula (1997). The inner product is not a metric, so each vector is
augmented with one coordinate that raises its norm to the maximum norm. On the resulting sphere,
a smaller distance to the query means a higher inner product.
"""

import heapq
import math
from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import numpy as np

# Bounds are relaxed by this fraction of the sphere's radius, so rounding never prunes a tie.
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node whose entries are sorted by distance from its routing vector.

    In a leaf, ``refs`` are vector ids. In an internal node they are page numbers, and each entry's
    subtree lies within its covering radius.
    """

    is_leaf: bool
    refs: np.ndarray
    vectors: np.ndarray
    parent_distances: list[float]
    radii: np.ndarray


@dataclass(frozen=True)
class MTree:
    """An M-tree stored as a list of pages, with the root at page 0."""

    pages: list[Page]
    sphere_radius: float

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk load top-down, assigning each vector to the nearest sampled routing vector."""
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        rng = np.random.default_rng(0)
        pages, nodes = [], [(np.arange(len(ids)), None)]

        def compute_distances(rows: np.ndarray, router: int | None) -> np.ndarray:
            if router is None:
                return np.zeros(len(rows))
            return np.linalg.norm(points[rows] - points[router], axis=1)

        while len(pages) < len(nodes):
            rows, router = nodes[len(pages)]
            is_leaf = len(rows) <= page_size
            if is_leaf:
                refs, radii = ids[rows], np.zeros(len(rows))
            else:
                children = _partition_points(points, rows, page_size, rng)
                rows = np.array([child_router for _, child_router in children])
                refs = np.arange(len(children)) + len(nodes)
                radii = np.array(
                    [compute_distances(*child).max() for child in children]
                )
                nodes += children
            router_dists = compute_distances(rows, router)
            order = np.argsort(router_dists)
            parent_dists = router_dists[order].tolist()
            pages.append(
                Page(
                    is_leaf,
                    refs[order],
                    vectors[rows[order]],
                    parent_dists,
                    radii[order],
                )
            )
        return cls(pages, math.sqrt(squared_norms.max()))

    def search(
        self,
        query: np.ndarray,
        k: int,
        exclude_id: int | None = None,
        whole: bool = False,
    ) -> tuple[list[tuple[int, float]], int]:
        """Return the top ``k`` (id, score) pairs and the number of inner products computed.

        Ties go to the smaller id. Set ``whole`` for integer vectors to score exactly up to 64 bits.
        """
        radius = self.sphere_radius
        norm = math.sqrt(query @ query)
        if whole and radius * norm >= 2**63:
            raise OverflowError(
                "Inner products of these vectors may not fit in 64 bits"
            )
        if whole and radius * norm >= 2**52:
            query = query.astype(np.int64)
        # The query is scaled onto the sphere, where the bounds are tightest.
        offset = 2 * radius**2
        scale = 2 * radius / norm if norm else 0
        tolerance = _DISTANCE_TOLERANCE * radius

        top_k, kth_score, max_dist, n_products = [], -math.inf, math.inf, 0
        queue = [(0.0, 0, 0.0)]
        while queue and queue[0][0] <= max_dist:
            _, page_no, router_dist = heapq.heappop(queue)
            page = self.pages[page_no]
            # Prune by the triangle inequality: d(query, entry) is at least
            # |d(query, router) - d(entry, router)|, and d(entry, router) is precomputed.
            if page.is_leaf:
                parent_dists = page.parent_distances
                candidates = slice(
                    bisect_left(parent_dists, router_dist - max_dist),
                    bisect_right(parent_dists, router_dist + max_dist),
                )
            else:
                candidates = (
                    np.abs(np.array(page.parent_distances) - router_dist) - page.radii
                    <= max_dist
                )
            scores = page.vectors[candidates].astype(query.dtype, copy=False) @ query
            n_products += len(scores)
            if not page.is_leaf:
                distances = np.sqrt(np.maximum(offset - scale * scores, 0))
                lower_bounds = distances - page.radii[candidates]
                for child in zip(
                    lower_bounds.tolist(),
                    page.refs[candidates].tolist(),
                    distances.tolist(),
                ):
                    heapq.heappush(queue, child)
            elif (qualifies := scores >= kth_score).any():
                hits = zip(
                    (-scores[qualifies]).tolist(),
                    page.refs[candidates][qualifies].tolist(),
                )
                top_k = sorted(top_k + [hit for hit in hits if hit[1] != exclude_id])[
                    :k
                ]
                if len(top_k) == k:
                    kth_score = -top_k[-1][0]
                    max_dist = math.sqrt(max(offset - scale * kth_score, 0)) + tolerance
        return [(vec_id, -neg_score) for neg_score, vec_id in top_k], n_products


def _partition_points(
    points: np.ndarray, rows: np.ndarray, page_size: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, int]]:
    """Partition rows by nearest routing vector and return (group, routing row) pairs."""
    routers = rng.choice(
        rows, min(page_size, math.ceil(1.5 * len(rows) / page_size)), replace=False
    )
    similarities = points[rows].astype(np.float32) @ points[routers].T.astype(
        np.float32
    )
    nearest = similarities.argmax(axis=1)
    groups = [(rows[nearest == i], router) for i, router in enumerate(routers)]
    if max(len(group) for group, _ in groups) > 0.9 * len(rows):
        # Duplicate vectors all map to the same router, so fall back to an even split.
        sorted_rows = rows[np.argsort(similarities[:, 0], kind="stable")]
        groups = [
            (group, group[0]) for group in np.array_split(sorted_rows, len(routers))
        ]
    return [(group, router) for group, router in groups if len(group)]
