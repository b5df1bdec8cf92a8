"""Iterative graph algorithms on a ``(src, dst)`` edge list.

Each iteration uses only joins and aggregations, so a high-degree node's edges are never collected in one
task. Each is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.lookup import with_join_hint, with_group_aggregates
from footfall.storage.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    create_scratch_dir,
    materialize_with_metrics,
    materialize,
)

_LEVELS_PER_MERGE = 8


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after ``iterations`` synchronous updates from uniform scores. Scores sum to 1.

    Duplicate edges add weight. A dangling node (no outgoing edges) distributes its score across all nodes.
    """
    # A zero-weight self-loop on every node keeps nodes without incoming edges in each iteration's result.
    with_self_loops = edges.selectExpr(
        "stack(3, src, dst, 1, src, src, 0, dst, dst, 0) AS (src, dst, weight)"
    )
    weights = checkpoint(
        with_self_loops.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    links = with_group_aggregates(weights, "src", F.sum("weight").alias("outgoing"))
    links, graph_metrics = checkpoint_with_metrics(
        links.selectExpr(
            "src", "dst", "coalesce(try_divide(weight, outgoing), 0) AS share"
        ),
        nodes=F.expr("count_if(src = dst)"),
    )
    num_nodes = max(graph_metrics["nodes"], 1)
    scores = links.filter("src = dst").select(
        "src", F.lit(1 / num_nodes).alias("score")
    )
    node_inflow = F.expr("sum(score * share) AS received")
    total_inflow = F.sum("received")
    for _ in range(iterations if graph_metrics["nodes"] else 0):
        inflow = (
            links.join(with_join_hint(scores, 32 * num_nodes), "src")
            .groupBy("dst")
            .agg(node_inflow)
        )
        inflow, inflow_metrics = checkpoint_with_metrics(inflow, passed_on=total_inflow)
        # Distribute the teleport and dangling-node mass uniformly.
        base_score = (1 - damping * inflow_metrics["passed_on"]) / num_nodes
        scores = inflow.selectExpr(
            "dst AS src", f"{base_score!r}D + {damping!r}D * received AS score"
        )
    return scores.withColumnRenamed("src", "node")


def shortest_paths(edges: DataFrame, root: str) -> DataFrame:
    """Return ``(node, depth, parent)`` for every node reachable from ``root``, with no depth limit.

    ``parent`` is the smallest predecessor at the previous depth. The search is breadth-first, and each
    iteration checkpoints one row per new node. The node sets grow with the graph, so they are never broadcast.
    """
    edges = checkpoint(edges.selectExpr("src AS parent", "dst AS node").distinct())
    root_columns = (
        F.lit(root).alias("node"),
        F.col("id").alias("depth"),
        F.lit(None).cast("string").alias("parent"),
    )
    visited = frontier = checkpoint(
        edges.sparkSession.range(1, numPartitions=1).select(*root_columns)
    )
    for depth in count(1):
        outgoing_edges = edges.join(
            frontier.selectExpr("node AS parent").hint("merge"), "parent", "left_semi"
        )
        candidates = outgoing_edges.groupBy("node").agg(F.min("parent").alias("parent"))
        next_frontier = _filter_unvisited(candidates, visited).selectExpr(
            "node", f"{depth}L AS depth", "parent"
        )
        frontier, metrics = checkpoint_with_metrics(next_frontier, nodes=F.count("*"))
        if not metrics["nodes"]:
            return visited
        visited = visited.union(frontier)
        if depth % _LEVELS_PER_MERGE == 0:
            visited = checkpoint(visited.hint("rebalance"))
        # Prune edges into visited nodes each time the depth doubles, so later iterations shuffle fewer edges.
        if depth.bit_count() == 1:
            edges = checkpoint(_filter_unvisited(edges, visited))


def _filter_unvisited(df: DataFrame, visited: DataFrame) -> DataFrame:
    return df.join(visited.select("node").hint("merge"), "node", "left_anti")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return :func:`component_labels` with the ``size`` of each node's component."""
    return with_group_aggregates(
        component_labels(edges), "component", F.count("*").alias("size")
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node, labelling each component with its minimum node id.

    Edge direction is ignored, and a self-loop can declare an isolated node. Uses the alternating
    large-star and small-star algorithm (Kiveris et al., 2014). The number of edges never grows, and a
    chain of n nodes takes about log n iterations.
    """
    scratch_dir = create_scratch_dir(edges.sparkSession)
    canonical_edges = edges.selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    ).distinct()
    input_edges = materialize(canonical_edges, f"{scratch_dir}/edges")
    current_edges = input_edges.filter("src != dst")
    for iteration in count():
        current_edges, metrics = materialize_with_metrics(
            _small_star(_large_star(current_edges)),
            f"{scratch_dir}/{iteration}",
            moved=F.count_if("moved"),
        )
        if not metrics["moved"]:
            break
    nodes = input_edges.selectExpr("explode(array(src, dst)) AS node").selectExpr(
        "node", "node AS dst"
    )
    return (
        nodes.union(current_edges.select("src", "dst"))
        .groupBy("node")
        .agg(F.min("dst").alias("component"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    neighbours = with_group_aggregates(
        symmetric_edges, "src", F.min("dst").alias("lowest")
    ).filter("dst > src")
    return neighbours.selectExpr(
        "dst AS src", "least(src, lowest) AS dst", "lowest < src AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(edges, "src", F.min("dst").alias("lowest"))
    relinked = neighbours.selectExpr(
        "IF(dst = lowest, src, dst) AS src",
        "lowest AS dst",
        "moved OR dst != lowest AS moved",
    )
    return relinked.groupBy("src", "dst").agg(F.bool_or("moved").alias("moved"))
