"""Exact top-k maximum inner product search for a factor model, without scoring all user-item pairs.

A rating is an inner product, so it is bounded by the product of the two vector norms. Items are scored in
growing bands by descending norm, and a user is pruned once no remaining item can enter their top k. Items
with few interactions have small norms, so the long tail of the catalogue is scored for very few users.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.lookup import with_join_hint
from footfall.operators.ordering import with_exclusive_prefix_sum
from footfall.operators.ranking import top_k
from footfall.storage.scratch import checkpoint, checkpoint_with_metrics

_FIRST_BAND = 4096
_BAND_GROWTH = 4
# Tile size: a task scores about this many users against at most this many items at a time.
_TILE_USERS = 8192
_TILE_ITEMS = 16384
_RATINGS_AT_ONCE = 2**20
_ROUNDING = 1e-6


def top_k_unseen_items(
    users: DataFrame, items: DataFrame, known: DataFrame, k: int
) -> DataFrame:
    """Return ``(user, item, rank_no)`` for each user's top ``k`` items, excluding pairs in ``known``.

    ``users`` has ``(user, features)``, ``items`` has ``(item, features)`` and ``known`` has ``(user, item)``.
    Ties are broken by ascending item id.
    """
    norm = F.expr("sqrt(aggregate(features, 0D, (total, x) -> total + double(x) * x))")
    items = with_exclusive_prefix_sum(
        items.withColumn("length", norm),
        [],
        [F.desc("length"), "item"],
        F.lit(1),
        "place",
    )
    items, item_metrics = checkpoint_with_metrics(items, size=F.count("*"))
    empty_list = F.array().cast("array<struct<rating: float, item: int>>")
    pending, metrics = checkpoint_with_metrics(
        users.withColumns({"length": norm, "best": empty_list}), users=F.count("*")
    )
    finished = [pending.limit(0)]
    start = 0
    end = _FIRST_BAND
    while metrics["users"] and start < item_metrics["size"]:
        band = items.filter(F.col("place").between(start, end - 1))
        scored = _scored(
            pending,
            metrics["users"],
            band,
            min(end, item_metrics["size"]) - start,
            known,
            k,
        )
        top_items = top_k(
            scored.union(pending.select("user", F.inline("best"))),
            k,
            [F.desc("rating"), "item"],
            ["user"],
        )
        top_by_user = top_items.groupBy("user").agg(
            F.collect_list(F.struct("rating", "item")).alias("best")
        )
        max_remaining_norm = (
            items.filter(F.col("place") == end).agg(F.max("length")).first()[0] or 0.0
        )
        exceeds_bound = F.array_min("best.rating") > F.col(
            "length"
        ) * max_remaining_norm * (1 + _ROUNDING)
        is_finished = F.coalesce(
            (F.array_size("best") == k) & exceeds_bound, F.lit(False)
        )
        updated = pending.drop("best").join(top_by_user.hint("merge"), "user", "left")
        updated, metrics = checkpoint_with_metrics(
            updated, users=F.count_if(~is_finished)
        )
        finished.append(updated.filter(is_finished))
        pending = updated.filter(~is_finished)
        start = end
        end = _BAND_GROWTH * end
    top_items = reduce(DataFrame.unionByName, finished, pending).select(
        "user", F.inline("best")
    )
    return checkpoint(
        top_k(top_items, k, [F.desc("rating"), "item"], ["user"]).drop("rating")
    )


def _scored(
    users: DataFrame,
    user_count: int,
    band: DataFrame,
    item_count: int,
    known: DataFrame,
    k: int,
) -> DataFrame:
    """Return ``(user, rating, item)`` for each user's top ``k`` unseen items per tile of the user-item matrix."""
    row_count = ceil(user_count / _TILE_USERS)
    column_count = ceil(item_count / _TILE_ITEMS)
    band = band.selectExpr("item", "features", f"int(place % {column_count}) AS column")
    known = known.join(with_join_hint(band.drop("features"), 32 * item_count), "item")
    known = known.groupBy("user", "column").agg(F.collect_list("item").alias("known"))
    user_tiles = users.selectExpr(
        "user", "features", f"pmod(hash(`user`), {row_count}) AS row"
    )
    user_tiles = user_tiles.withColumn(
        "column", F.explode(F.sequence(F.lit(0), F.lit(column_count - 1)))
    )
    user_tiles = user_tiles.join(known.hint("merge"), ["user", "column"], "left")
    item_tiles = band.withColumn(
        "row", F.explode(F.sequence(F.lit(0), F.lit(row_count - 1)))
    )
    user_tiles, item_tiles = (
        df.repartition(row_count * column_count, "row", "column")
        for df in (user_tiles, item_tiles)
    )
    tiles = user_tiles.groupBy("row", "column").cogroup(
        item_tiles.groupBy("row", "column")
    )
    return tiles.applyInArrow(_make_tile_scorer(k), "user int, rating float, item int")


def _make_tile_scorer(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the tile scorer as a closure, so Spark pickles it by value and executors do not need this package."""

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .astype(np.float64)
        )

    def score_tile(users: pa.Table, items: pa.Table) -> pa.Table:
        results = [[np.empty(0, dtype) for dtype in (np.int32, np.float32, np.int32)]]
        items = items.sort_by("item")
        ids = items["item"].to_numpy()
        factors = to_matrix(items).T
        batch_size = max(_RATINGS_AT_ONCE // len(items), 1)
        for start in range(0, len(users), batch_size):
            batch = users.slice(start, batch_size)
            ratings = (to_matrix(batch) @ factors).astype(np.float32)
            known = batch["known"].combine_chunks()
            ratings[
                known.value_parent_indices().to_numpy(),
                ids.searchsorted(known.flatten().to_numpy()),
            ] = -np.inf
            kth_rating = np.partition(ratings, -min(k, len(ids)))[
                :, [-min(k, len(ids))]
            ]
            rows, cols = np.nonzero(
                ratings >= np.maximum(kth_rating, np.finfo(np.float32).min)
            )
            order = np.lexsort((-ratings[rows, cols], rows))[
                np.arange(len(rows)) - rows.searchsorted(rows) < k
            ]
            results.append(
                [
                    batch["user"].to_numpy()[rows[order]],
                    ratings[rows, cols][order],
                    ids[cols[order]],
                ]
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["user", "rating", "item"]
        )

    return score_tile
