"""Pair generation for inherently pairwise results.

Members are hashed into tiles of about ``tile_size``, and the join key is a pair of tiles. This
spreads a large group's self-join across many tasks and bounds the work in each.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.lookup import aggregate_for_skew_join

TILE_SIZE = 500


def generate_group_pairs(
    df: DataFrame, group_col: str, member_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``(group_col, a, b)`` with ``a < b`` for each pair within a group. Reads ``df`` twice."""
    group_sizes = aggregate_for_skew_join(
        df, group_col, F.count("*").alias("members")
    ).filter("members > 1")
    return _tiled_self_join(
        df.join(group_sizes, group_col), [group_col], member_col, tile_size
    )


def generate_all_pairs(
    df: DataFrame, member_col: str, row_count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``(a, b)`` with ``a < b`` for each pair in ``df``, which has ``row_count`` rows."""
    return _tiled_self_join(
        df.withColumn("members", F.lit(max(row_count, 1))), [], member_col, tile_size
    )


def _tiled_self_join(
    df: DataFrame, keys: Sequence[str], member_col: str, tile_size: int
) -> DataFrame:
    tiled = df.selectExpr(
        *keys, f"{member_col} AS one", f"ceil(members / {tile_size}) AS tiles"
    )
    tiled = tiled.selectExpr("*", "pmod(xxhash64(one), tiles) AS tile")
    left = tiled.selectExpr(
        *keys, "tile AS low", "explode(sequence(tile, tiles - 1)) AS high", "one"
    )
    right = tiled.selectExpr(
        *keys, "explode(sequence(0L, tile)) AS low", "tile AS high", "one AS other"
    )
    pairs = left.join(right, [*keys, "low", "high"]).filter("low < high OR one < other")
    return pairs.selectExpr(
        *keys, "least(one, other) AS a", "greatest(one, other) AS b"
    )
