"""K-means clustering of visitors by the page types they view."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.pages import FORUM_PATH, HOME_PATH, SEARCH_PATH
from footfall.operators.requests import filter_known_clients
from footfall.storage.scratch import checkpoint_with_metrics

SHARE_FEATURES = {
    "thread_share": "thread_id IS NOT NULL",
    "forum_share": f"path = '{FORUM_PATH}'",
    "search_share": f"path = '{SEARCH_PATH}'",
    "home_share": f"path = '{HOME_PATH}'",
}

# The widest feature range is divided into this many steps, giving at most 17^4 grid cells.
_GRID_STEPS = 16
_RESTARTS = 10
_CONVERGENCE_TOLERANCE = 0.01


def segment_visitors(
    requests: DataFrame, segment_count: int = 5, seed: int = 0
) -> DataFrame:
    """Return each visitor's share of views by page type and its zero-based k-means ``segment``.

    Runs Lloyd's algorithm on all visitors until at most 1% would be reassigned. A single random
    initialization can converge to a poor local optimum, so the initial centroids come from the best
    of several restarts on a coarse grid whose size is independent of the number of visitors.
    """
    shares = [
        F.expr(f"count_if({predicate}) / count(*) AS {name}")
        for name, predicate in SHARE_FEATURES.items()
    ]
    points, metrics = checkpoint_with_metrics(
        filter_known_clients(requests).filter("is_page").groupBy("client").agg(*shares),
        spread=F.greatest(
            *(F.expr(f"max({name}) - min({name})") for name in SHARE_FEATURES)
        ),
    )
    if not metrics["spread"]:
        return points.withColumn("segment", F.lit(0).cast("long"))

    step = metrics["spread"] / _GRID_STEPS
    weights, cell_means = _summarize(
        points, [F.floor(F.col(name) / step) for name in SHARE_FEATURES], F.count("*")
    )
    centroids = _init_centroids(
        cell_means, weights, segment_count, np.random.default_rng(seed)
    )

    previous_segment = F.lit(-1)
    while True:
        segment = _nearest_centroid(centroids)
        reassigned_counts, centroids = _summarize(
            points, [segment], F.count_if(segment != previous_segment)
        )
        if reassigned_counts.sum() <= _CONVERGENCE_TOLERANCE * weights.sum():
            return points.withColumn("segment", previous_segment)
        previous_segment = segment


def _summarize(
    points: DataFrame, keys: list[Column], count_expr: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect ``count_expr`` and the feature means for each grid cell or segment, sorted by ``keys``."""
    groups = points.groupBy(*keys).agg(
        count_expr, *(F.avg(name) for name in SHARE_FEATURES)
    )
    summary = np.array(sorted(groups.collect()), dtype=float)[:, len(keys) :]
    return summary[:, 0], summary[:, 1:]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return an expression for the index of the centroid nearest to a visitor's features."""
    distances = ", ".join(
        " + ".join(
            f"power({name} - {value!r}D, 2)"
            for name, value in zip(SHARE_FEATURES, centroid)
        )
        for centroid in centroids.tolist()
    )
    return F.expr(
        f"array_position(array({distances}), array_min(array({distances}))) - 1"
    )


def _init_centroids(
    cell_means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-inertia centroids from several weighted k-means++ runs on the grid cells."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centroids) ** 2).sum(axis=2)

    def inertia(centroids: np.ndarray) -> float:
        return weights @ squared_distances(centroids).min(axis=1)

    def run_kmeans() -> np.ndarray:
        chosen, sampling_weights = [], weights
        while len(chosen) < k and sampling_weights.any():
            chosen.append(
                rng.choice(len(cell_means), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(cell_means[chosen]).min(
                axis=1
            )
        centroids = cell_means[chosen]
        while True:
            labels = squared_distances(centroids).argmin(axis=1)
            cluster_masks = [labels == label for label in np.unique(labels)]
            new_centroids = np.array(
                [
                    np.average(cell_means[mask], 0, weights[mask])
                    for mask in cluster_masks
                ]
            )
            if inertia(new_centroids) >= inertia(centroids):
                return centroids
            centroids = new_centroids

    return min((run_kmeans() for _ in range(_RESTARTS)), key=inertia)
