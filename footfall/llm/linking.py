"""Find edges that connect similar members within groups of any size, without enumerating all pairs.

Each group is partitioned into blocks of bounded size, and its most central member, the pivot, is replicated
to every block. One task links the similar members within a block. This fully resolves single-block groups,
and in a very large group of near-duplicates it connects almost all members to the pivot at linear cost.

Members still disconnected from the pivot are then compared with every other block in tiles of two blocks,
so no connection is missed. The work is multiplied only by the number of these disconnected members.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import join_sparse
from footfall.llm.tasks import map_rows
from footfall.operators.lookup import with_group_aggregates
from footfall.storage.scratch import checkpoint_with_metrics

BLOCK_MEMBERS = 1024
BLOCK_BYTES = 2 * 1024 * 1024

# Takes a tile's payloads and returns a function that reports which ``candidates`` are similar to member ``index``.
Comparison = Callable[[list], Callable[[int, np.ndarray], np.ndarray]]


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    compare: Comparison,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``(src, dst)`` edges with the same connected components as all similar pairs within groups.

    ``members`` has columns ``(group, id, centrality, bytes)``, where ``bytes`` is the size of the member's
    row in ``payloads``, which has columns ``(id, payload)``.
    """
    block_fraction = F.greatest(
        F.lit(1 / block_members), F.least(F.col("bytes") / BLOCK_BYTES, F.lit(1.0))
    )
    members = with_group_aggregates(
        members.withColumn("share", block_fraction),
        "group",
        F.ceil(F.sum("share")).alias("blocks"),
        F.max(F.struct("centrality", "id"))["id"].alias("pivot"),
    )
    assigned_block = F.array(_hash_to_block("blocks"))
    blocks = F.when(F.col("id") == F.col("pivot"), _index_range("blocks")).otherwise(
        assigned_block
    )
    assignments = members.select(
        "group", "pivot", "id", "share", F.col("id").alias("root"), "blocks"
    )
    linked = _link_tiles(
        assignments.withColumn("tile", F.explode(blocks)), payloads, compare
    )
    linked, metrics = checkpoint_with_metrics(
        linked, apart=F.expr("count_if(blocks > 1 AND root != pivot)")
    )
    if metrics["apart"]:
        linked = linked.union(
            _link_tiles(
                _assign_cross_block_tiles(linked.filter("blocks > 1")),
                payloads,
                compare,
            )
        )
    return linked.filter("id != root").selectExpr("id AS src", "root AS dst")


def _assign_cross_block_tiles(linked: DataFrame) -> DataFrame:
    """Assign tiles that pair each block of members disconnected from the pivot with every block in the group."""
    is_disconnected = F.col("root") != F.col("pivot")
    members = with_group_aggregates(
        linked.filter("id != pivot"),
        "group",
        F.ceil(F.sum(F.when(is_disconnected, F.col("share")).otherwise(0))).alias(
            "apart"
        ),
        F.ceil(F.sum(F.when(is_disconnected, 0).otherwise(F.col("share")))).alias(
            "tied"
        ),
    ).filter("apart > 0")
    block = F.when(is_disconnected, _hash_to_block("apart")).otherwise(
        F.col("apart") + _hash_to_block("tied")
    )
    num_paired_blocks = F.col("apart") + F.when(
        is_disconnected, F.col("tied")
    ).otherwise(0)
    return (
        members.withColumns({"block": block, "partners": num_paired_blocks})
        .withColumn("partner", F.explode(_index_range("partners")))
        .withColumn(
            "tile",
            F.expr("least(block, partner) * (apart + tied) + greatest(block, partner)"),
        )
    )


def _hash_to_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(blocks))


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _link_tiles(
    assignments: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    assignments = assignments.select(
        "group", "pivot", "blocks", "tile", "id", "root", "share"
    )
    tiles = (
        join_sparse(payloads, assignments, ["id"])
        .groupBy("group", "pivot", "blocks", "tile")
        .agg(*(F.collect_list(name) for name in ("id", "root", "share", "payload")))
        .drop("tile")
    )
    schema = "group long, pivot long, blocks long, id long, root long, share double"
    return map_rows(tiles, partial(_link_tile, compare), schema)


def _link_tile(
    compare: Comparison,
    group: int,
    pivot: int,
    blocks: int,
    ids: list[int],
    roots: list[int],
    shares: list[float],
    payloads: list,
) -> Iterator[tuple]:
    """Assign each connected component one root: the pivot if connected to it, otherwise its smallest current root."""
    is_similar = compare(payloads)
    roots = np.array(roots)
    order = np.argsort(np.array(ids) != pivot, kind="stable")
    for offset, index in enumerate(order[:-1], 1):
        candidates = order[offset:][roots[order[offset:]] != roots[index]]
        if len(candidates) and len(
            matches := candidates[is_similar(index, candidates)]
        ):
            merged_roots = {int(roots[index]), *roots[matches].tolist()}
            roots[np.isin(roots, list(merged_roots), kind="sort")] = (
                pivot if pivot in merged_roots else min(merged_roots)
            )
    for member in zip(ids, roots.tolist(), shares):
        yield group, pivot, blocks, *member
