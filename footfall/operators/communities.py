"""Modularity-based community detection on an undirected multigraph of ``(src, dst)`` rows.

Communities start as single nodes and are merged level by level, coarsening the graph each time. Individual
nodes are then moved between communities. Each phase runs until its modularity gain drops to a threshold.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graphs import connected_components
from footfall.storage.scratch import (
    create_scratch_dir,
    materialize_with_metrics,
    materialize,
)

MIN_MERGE_GAIN = 0.05
MIN_MOVE_GAIN = 0.002


@dataclass(frozen=True)
class _CommunityState:
    """Community assignments and the aggregated graph between communities."""

    members: DataFrame  # (node, label)
    links: DataFrame  # (src, dst, weight) between labels, in both directions
    degrees: DataFrame  # (src, degree) per label
    edge_ends: int
    modularity: float


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return ``(node, community, size)`` for every node.

    Each community is connected and labelled with its minimum node id. Duplicate edges add weight.
    """
    scratch_dir = create_scratch_dir(edges.sparkSession)
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "1L AS weight"
    )
    initial = best = _build_community_state(
        symmetric_edges, None, f"{scratch_dir}/nodes"
    )
    if not initial.edge_ends:
        return initial.members.selectExpr("node", "label AS community", "1L AS size")

    for level in count():
        merged = _merge_communities(best, level, f"{scratch_dir}/merge-{level}")
        gain = merged.modularity - best.modularity
        best = merged if gain > 0 else best
        if gain <= MIN_MERGE_GAIN * max(best.modularity, 0):
            break

    for iteration in count():
        moved = _move_nodes(initial, best, iteration, f"{scratch_dir}/move-{iteration}")
        gain = moved.modularity - best.modularity
        best = moved if gain > 0 else best
        if gain <= MIN_MOVE_GAIN:
            break
    return _split_disconnected_communities(initial, best.members)


def _build_community_state(
    edges: DataFrame, members: DataFrame | None, path: str
) -> _CommunityState:
    """Sum parallel edge weights and compute modularity. Without ``members``, each node is its own community."""
    aggregated, metrics = materialize_with_metrics(
        edges.groupingSets([["src", "dst"], ["src"]], "src", "dst").agg(
            F.sum("weight").alias("weight")
        ),
        f"{path}/links",
        ends=F.expr("coalesce(sum(IF(dst IS NULL, weight, 0)), 0)"),
        squares=F.expr("sum(IF(dst IS NULL, power(weight, 2), 0))"),
        inside=F.expr("sum(IF(src = dst, weight, 0))"),
    )
    total_degree = metrics["ends"]
    modularity = (
        metrics["inside"] / total_degree - metrics["squares"] / total_degree**2
        if total_degree
        else 0.0
    )
    edges = aggregated.filter("dst IS NOT NULL")
    degrees = aggregated.filter("dst IS NULL").selectExpr(
        "src", "double(weight) AS degree"
    )
    members = (
        degrees.selectExpr("src AS node", "src AS label")
        if members is None
        else members
    )
    return _CommunityState(members, edges, degrees, total_degree, modularity)


def _merge_communities(
    state: _CommunityState, level: int, path: str
) -> _CommunityState:
    """Merge each pair of mutual best neighbours, along with communities whose best neighbour is in the pair.

    A community's best neighbour has the most significant excess of edge weight over the expected weight
    (Noack and Rotta, 2009). A small jitter breaks ties and long best-neighbour chains. Merging only along
    edges keeps every community connected.
    """
    candidates = state.links.filter("src != dst").join(state.degrees, "src")
    candidates = candidates.join(state.degrees.toDF("dst", "dst_degree"), "dst")
    scored = candidates.selectExpr(
        "src",
        "dst",
        f"""(weight - degree * dst_degree / {state.edge_ends}) / sqrt(degree * dst_degree)
            * (1 + pmod(xxhash64(least(src, dst), greatest(src, dst), {level}), 1000000) / 1e7)
            AS score""",
    )
    best_neighbours = (
        scored.filter("score > 0")
        .groupBy("src")
        .agg(F.max_by("dst", "score").alias("dst"))
    )
    best_neighbours = materialize(best_neighbours, f"{path}/choices")
    mutual_pairs = best_neighbours.join(
        best_neighbours.toDF("dst", "src"), ["src", "dst"], "left_semi"
    )
    label_mapping = best_neighbours.join(
        mutual_pairs.selectExpr("dst", "least(src, dst) AS renamed"), "dst"
    )
    label_mapping = label_mapping.select("src", "renamed")
    edges = _remap_values(
        _remap_values(state.links, "src", label_mapping), "dst", label_mapping
    )
    return _build_community_state(
        edges, _remap_values(state.members, "label", label_mapping), path
    )


def _move_nodes(
    initial: _CommunityState, state: _CommunityState, iteration: int, path: str
) -> _CommunityState:
    """Move nodes to the neighbouring community with the highest modularity gain.

    Each iteration holds a different quarter of the nodes fixed, so neighbours do not oscillate indefinitely.
    """
    members = state.members
    neighbours = initial.links.join(members.toDF("dst", "label"), "dst").select(
        "src", "label", "weight"
    )
    grouped_edges = neighbours.union(members.selectExpr("node", "label", "0L")).groupBy(
        "src", "label"
    )
    candidates = (
        grouped_edges.agg(F.sum("weight").alias("weight"))
        .join(state.degrees.toDF("label", "group_degree"), "label")
        .join(initial.degrees.join(members.toDF("src", "own"), "src"), "src")
        .filter(f"label = own OR pmod(xxhash64(src, {iteration}), 4) > 0")
    )
    gain = f"weight - degree * (group_degree - IF(label = own, degree, 0)) / {initial.edge_ends}"
    labels = candidates.groupBy(F.col("src").alias("node")).agg(
        F.expr(f"max_by(label, struct({gain}, label = own, label)) AS label")
    )
    labels = materialize(labels, f"{path}/members")
    return _build_community_state(
        _remap_values(_remap_values(initial.links, "src", labels), "dst", labels),
        labels,
        path,
    )


def _remap_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using the two-column ``mapping``. Unmapped values are unchanged."""
    joined = df.join(mapping.toDF(column, "_renamed"), column, "left")
    return joined.withColumn(column, F.coalesce("_renamed", column)).select(df.columns)


def _split_disconnected_communities(
    initial: _CommunityState, members: DataFrame
) -> DataFrame:
    """Split communities that node moves have disconnected, which can only increase modularity."""
    internal_edges = initial.links.join(members.toDF("src", "label"), "src")
    internal_edges = internal_edges.join(
        members.toDF("dst", "label"), ["dst", "label"]
    ).select("src", "dst")
    components = connected_components(
        internal_edges.union(members.select("node", "node"))
    )
    return components.selectExpr("node", "component AS community", "size")
