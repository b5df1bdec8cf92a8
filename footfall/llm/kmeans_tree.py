"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for inner product search."""

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree numbered breadth-first from the root (0), so each node's children form a contiguous range.

    ``reach`` is the expected maximum deviation of a node's members from its centroid along any given direction.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split ``sample`` with k-means until each leaf contains about ``leaf_size`` rows."""
        rng = np.random.default_rng(0)
        centroids = [sample.mean(axis=0)]
        radii = []
        children = []
        queue = deque([sample])
        while queue:
            members = queue.popleft()
            std = np.sqrt(((members - centroids[len(children)]) ** 2).mean())
            radii.append(std * np.sqrt(2 * np.log(len(members) + 1)))
            clusters = _split_cluster(
                members, min(branching, len(members) // leaf_size), rng
            )
            children.append(range(len(centroids), len(centroids) + len(clusters)))
            centroids += [centroid for centroid, _ in clusters]
            queue += [cluster for _, cluster in clusters]
        return cls(np.array(centroids), np.array(radii), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if not (children := self.children[node]):
                leaves[rows] = node
                continue
            nearest = _nearest_centroid(
                vectors[rows], self.centres[children.start : children.stop]
            )
            stack += [
                (children[child], rows[nearest == child])
                for child in np.unique(nearest)
            ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, keeping unexplored branches in a priority queue."""
        norm, queue = np.linalg.norm(query), [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not (children := self.children[node]):
                yield node
                continue
            scores = (
                self.centres[children.start : children.stop] @ query
                + norm * self.reach[children.start : children.stop]
            )
            for entry in zip((-scores).tolist(), children):
                heapq.heappush(queue, entry)


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _split_cluster(
    members: np.ndarray, k: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(centroid, members)`` for up to ``k`` clusters, or an empty list if there are fewer than two."""
    if k < 2:
        return []
    centroids = members[rng.choice(len(members), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _nearest_centroid(members, centroids)
        clusters = [members[nearest == cluster_id] for cluster_id in np.unique(nearest)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return list(zip(centroids, clusters)) if len(clusters) > 1 else []
