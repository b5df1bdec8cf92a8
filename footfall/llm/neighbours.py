"""Approximate nearest neighbour search by inner product, with empirically calibrated recall.

A k-means tree is fitted to a bounded sample, and every row is assigned to a leaf. Leaves are packed into
shards of bounded size; an oversized leaf is split across several. Each query is routed only to the shards
containing the leaves it visits. One task loads each shard into memory and processes its queries as a stream.

The number of leaves to visit is calibrated first: an exact search over all rows gives the ground truth for
a sample of queries, and the visit count is increased until it reaches the target recall on that sample.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import deduplicate_by_key
from footfall.llm.kmeans_tree import KMeansTree
from footfall.llm.tasks import map_partitions, map_rows
from footfall.storage.scratch import checkpoint

_SCORE_BATCH_SIZE = 2_000_000
_MIN_SHARD_ROWS = 256


@dataclass(frozen=True)
class TreeSearch:
    """Search settings. ``sample_rows`` and ``calibration_queries`` cap the hash-based samples sent to the driver."""

    k: int = 20
    recall: float = 0.95
    branching: int = 16
    leaf_size: int = 16
    sample_rows: int = 32_768
    calibration_queries: int = 256
    shard_bytes: int = 32 << 20


@dataclass(frozen=True)
class _ShardDirectory:
    """Query routing metadata: the tree, plus the row count and shard range of each leaf."""

    tree: KMeansTree
    sizes: dict[int, int]
    shards: dict[int, range]

    def filled_leaves(self, query: list[float]) -> Iterator[int]:
        return filter(self.sizes.__contains__, self.tree.best_bins(np.array(query)))

    def route(
        self, visits: int, min_rows: int, query_id: int, query: list[float]
    ) -> Iterator[tuple]:
        """Emit one row per shard for the query's first ``visits`` leaves, or more if needed to cover ``min_rows``."""
        leaves_by_shard, row_count = defaultdict(list), 0
        for visited, leaf in enumerate(self.filled_leaves(query)):
            if visited >= visits and row_count >= min_rows:
                break
            row_count += self.sizes[leaf]
            for shard in self.shards[leaf]:
                leaves_by_shard[shard].append(leaf)
        return (
            (shard, query_id, query, leaves)
            for shard, leaves in leaves_by_shard.items()
        )


class TreeIndex:
    """An index of all valid ``(vec_id, embedding)`` rows, organized by leaf and shard."""

    def __init__(self, vectors: DataFrame, search: TreeSearch = TreeSearch()):
        self._search = search
        vectors = _filter_valid_vectors(vectors)
        modal_size = (
            vectors.groupBy(F.size("vector").alias("size"))
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        self.dimensions, self.size = modal_size or (1, 0)
        vectors = vectors.filter(F.size("vector") == self.dimensions)
        # Downsample first so that the tasks return only about twice the sample size in total.
        downsampled = vectors.filter(
            F.pmod(F.hash("id"), F.lit(max(self.size // (2 * search.sample_rows), 1)))
            == 0
        )
        sample = (
            downsampled.orderBy(F.xxhash64("id"), "id")
            .limit(search.sample_rows)
            .toArrow()["vector"]
        )
        points = (
            np.unique(_to_matrix(sample.combine_chunks()), axis=0)
            if len(sample)
            else np.zeros((1, self.dimensions))
        )
        tree = KMeansTree.fit(points, search.branching, search.leaf_size)

        def assign_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for batch in filter(len, batches):
                yield [
                    batch["id"],
                    batch["vector"],
                    tree.leaves_of(_to_matrix(batch["vector"])),
                ]

        assigned = checkpoint(
            map_partitions(
                vectors,
                assign_leaves,
                f"id long, vector {dict(vectors.dtypes)['vector']}, leaf int",
            )
        )
        leaf_sizes = dict(assigned.groupBy("leaf").count().collect())
        target_rows = max(
            self.size // (2 * vectors.sparkSession.sparkContext.defaultParallelism),
            _MIN_SHARD_ROWS,
        )
        shards = _pack_leaves(
            leaf_sizes,
            max(min(target_rows, search.shard_bytes // (8 * self.dimensions)), 1),
        )
        self._directory = _ShardDirectory(tree, leaf_sizes, shards)
        # Small enough to broadcast: one row per leaf, and there are fewer leaves than sampled rows.
        shard_lookup = vectors.sparkSession.createDataFrame(
            [(leaf, ids.start, len(ids)) for leaf, ids in shards.items()],
            "leaf int, first int, count int",
        )
        shard = F.col("first") + F.pmod(F.hash("id"), F.col("count"))
        self._rows = assigned.join(F.broadcast(shard_lookup), "leaf").select(
            shard.alias("shard"), "id", "vector", "leaf"
        )

    @property
    def leaves(self) -> int:
        return len(self._directory.sizes)

    def search(self, queries: DataFrame, visits: int | None = None) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)``, searching ``visits`` leaves per query (calibrated by default)."""
        queries = self._fitting(queries)
        return self._search_leaves(queries, visits or self._calibrate(queries)).drop(
            "leaf"
        )

    def calibrate(self, queries: DataFrame) -> int:
        """Return the number of leaf visits at which mean recall minus two standard errors meets the target."""
        return self._calibrate(self._fitting(queries))

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            F.size("vector") == self.dimensions
        )

    def _calibrate(self, queries: DataFrame) -> int:
        sample = checkpoint(
            queries.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(
                self._search.calibration_queries
            )
        )
        ground_truth = (
            self._search_leaves(sample, self.leaves)
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
        )
        vectors = dict(sample.collect())
        required_visits = []
        for query_id, leaves in ground_truth.collect():
            leaf_rank = {
                leaf: rank
                for rank, leaf in enumerate(
                    self._directory.filled_leaves(vectors[query_id]), 1
                )
            }
            required_visits.append(np.array([leaf_rank[leaf] for leaf in leaves]))
        visits = 1
        while required_visits and visits < self.leaves:
            recalls = np.array([(ranks <= visits).mean() for ranks in required_visits])
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
                >= self._search.recall
            ):
                break
            visits = math.ceil(1.1 * visits)
        return visits

    def _search_leaves(self, queries: DataFrame, visits: int) -> DataFrame:
        k = self._search.k
        route = partial(self._directory.route, visits, k + 1)
        routed = map_rows(
            queries, route, "shard int, id long, query array<double>, leaves array<int>"
        )
        rows_and_queries = (
            self._rows.unionByName(routed, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", F.col("leaf").asc_nulls_last(), "id")
        )
        schema = "query_id long, vec_id long, score double, leaf int"
        candidates = map_partitions(
            rows_and_queries, partial(_search_shards, k), schema
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
        ).filter(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, search: TreeSearch = TreeSearch()
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` by inner product.

    Both inputs have ``(vec_id, embedding)``; other columns are ignored. A query never matches the row with
    its own id. Scores are exact, in double precision, and ties go to the smaller id. Rows are excluded if
    their id is null or their vector is null, zero, non-finite or not of the most common dimension. Rows are
    deduplicated by id, keeping the vector that sorts last. The result is empty if there are no valid rows.
    """
    return TreeIndex(vectors, search).search(queries)


class _Shard:
    """The rows of one shard in memory, ordered by leaf and id."""

    def __init__(self, batches: list[pa.RecordBatch], k: int):
        rows = pa.concat_batches(batches)
        vectors = _to_matrix(rows["vector"])
        ids = rows["id"].to_numpy()
        # Among duplicate vectors, only the k + 1 smallest ids can appear in any query's top k.
        _, group_ids = np.unique(
            np.column_stack([rows["leaf"].to_numpy(), vectors]),
            axis=0,
            return_inverse=True,
        )
        order = np.lexsort((ids, group_ids))
        keep_idx = np.sort(order[_ranks_within_groups(group_ids[order]) <= k])
        self._k = k
        self._ids = ids[keep_idx]
        self._vectors = vectors[keep_idx]
        self._leaves = rows["leaf"].to_numpy()[keep_idx]
        self._largest = np.abs(vectors).max()

    def search(self, queries: pa.RecordBatch) -> Iterator[list]:
        batch_size = max(_SCORE_BATCH_SIZE // len(self._ids), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            ids, vectors = batch["id"].to_numpy(), _to_matrix(batch["query"])
            query_idx, row_idx = self._shortlist(vectors, batch["leaves"])
            query_idx, row_idx = (
                idx[ids[query_idx] != self._ids[row_idx]]
                for idx in (query_idx, row_idx)
            )
            # Sum in a fixed order so that ties are exact; matrix multiplication does not guarantee an order.
            scores = np.zeros(len(row_idx))
            for dimension in range(vectors.shape[1]):
                scores += (
                    vectors[query_idx, dimension] * self._vectors[row_idx, dimension]
                )
            order = np.lexsort((self._ids[row_idx], -scores, query_idx))
            top_k = order[_ranks_within_groups(query_idx[order]) < self._k]
            yield [
                ids[query_idx[top_k]],
                self._ids[row_idx[top_k]],
                scores[top_k],
                self._leaves[row_idx[top_k]],
            ]

    def _shortlist(
        self, vectors: np.ndarray, query_leaves: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(query, row)`` indices of the top k + 1 in each query's leaves, plus any within rounding error."""
        leaves = query_leaves.flatten().to_numpy()
        visit_query_idx = np.repeat(
            np.arange(len(vectors)), query_leaves.value_lengths().to_numpy()
        )
        order = np.argsort(leaves, kind="stable")
        scores = np.full((len(vectors), len(self._ids)), -np.inf)
        for run_start, run_end in pairwise(_run_bounds(leaves[order])):
            start, end = np.searchsorted(
                self._leaves, leaves[order[run_start]] + np.arange(2)
            )
            query_idx = visit_query_idx[order[run_start:run_end]]
            scores[query_idx, start:end] = (
                vectors[query_idx] @ self._vectors[start:end].T
            )
        cutoff_idx = max(len(self._ids) - self._k - 1, 0)
        tolerance = 1e-12 * self._largest * np.abs(vectors).sum(axis=1)
        min_scores = np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx] - tolerance
        return np.nonzero((scores >= min_scores[:, None]) & (scores > -np.inf))


def _search_shards(k: int, batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Search each shard in a partition. A shard's rows must precede its queries, which are streamed."""
    current_shard_id = None
    row_batches = []
    shard = None
    for batch in batches:
        run_keys = 2 * batch["shard"].to_numpy() + batch["leaf"].is_null().to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(_run_bounds(run_keys)):
            shard_id, is_query = divmod(run_keys[start], 2)
            if shard_id != current_shard_id:
                current_shard_id = shard_id
                row_batches = []
                shard = None
            if not is_query:
                row_batches.append(batch.slice(start, end - start))
            elif row_batches:
                shard = shard or _Shard(row_batches, k)
                yield from shard.search(batch.slice(start, end - start))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep one finite, non-zero vector per non-null id. Float32 is stored and shuffled as is, then upcast in tasks."""
    rows = vectors.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    if dict(rows.dtypes)["vector"] != "array<float>":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return deduplicate_by_key(valid_rows, "id", "vector")


def _pack_leaves(leaf_sizes: dict[int, int], shard_rows: int) -> dict[int, range]:
    """Map leaves to shards, co-locating adjacent leaves where they fit since queries often visit them together."""
    shards, shard_count, free_rows = {}, 0, 0
    for leaf, size in sorted(leaf_sizes.items()):
        shards_needed = math.ceil(size / shard_rows)
        if size > free_rows:
            shard_count = shard_count + shards_needed
            free_rows = shard_rows
        shards[leaf], free_rows = (
            range(shard_count - shards_needed, shard_count),
            free_rows - size,
        )
    return shards


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def _run_bounds(values: np.ndarray) -> list[int]:
    """Return the start index of each run of equal non-negative values, followed by the end of the last run."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-1)).tolist()


def _ranks_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its group. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)
