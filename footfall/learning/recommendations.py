"""Thread recommendations using matrix factorization of client reading history."""

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.concurrency import run_concurrently
from footfall.learning.scoring import top_k_unseen_items
from footfall.operators.lookup import LookupTable, with_group_aggregates
from footfall.operators.ordering import with_exclusive_prefix_sum
from footfall.operators.requests import filter_thread_reads
from footfall.storage.scratch import checkpoint, checkpoint_with_metrics

MIN_THREADS_READ = 3


def recommend_threads(
    requests: DataFrame,
    k: int = 10,
    hold_out_latest: bool = False,
    factors: int = 64,
    iterations: int = 4,
) -> DataFrame:
    """Return the top ``k`` unread threads, ranked from 1, for each client that has read at least three.

    Trains implicit-feedback ALS on all client-thread pairs. Every thread is a candidate, so a client gets
    fewer than ``k`` only if there are not enough unread threads. With ``hold_out_latest``, each eligible
    client's latest thread is excluded from training so it can be used for evaluation.
    """
    pairs = checkpoint(_build_training_pairs(requests, hold_out_latest))
    user_lookup, item_lookup = run_concurrently(
        requests.sparkSession,
        lambda: _build_index_lookup(pairs.selectExpr("client AS reader"), "user"),
        lambda: _build_index_lookup(pairs.selectExpr("thread_id AS thread"), "item"),
    )
    pairs = item_lookup.join(
        user_lookup.join(pairs, F.expr("client = reader")), F.expr("thread_id = thread")
    )
    pairs, metrics = checkpoint_with_metrics(pairs, regular=F.count_if("regular"))
    if not metrics["regular"]:
        return pairs.limit(0).selectExpr("client", "0L AS rank_no", "thread_id")

    model = _fit_als(pairs, factors, iterations)
    seen = pairs.filter("regular").select("user", "item")
    user_factors = model.userFactors.toDF("user", "features").join(
        seen.select("user").distinct().hint("merge"), "user"
    )
    top_items = top_k_unseen_items(
        user_factors, model.itemFactors.toDF("item", "features"), seen, k
    )
    top_items = top_items.withColumnsRenamed({"user": "for_user", "item": "best_item"})
    resolved = item_lookup.join(
        user_lookup.join(top_items, F.expr("for_user = `user`")),
        F.expr("best_item = item"),
    )
    return resolved.selectExpr("reader AS client", "rank_no", "thread AS thread_id")


def _build_training_pairs(requests: DataFrame, hold_out_latest: bool) -> DataFrame:
    """Return ``(client, thread_id, regular, known)``, where ``known`` is the client's number of training pairs."""
    reads = checkpoint(
        filter_thread_reads(requests)
        .groupBy("client", "thread_id")
        .agg(F.min("second").alias("opened"))
    )
    latest_thread = F.max(F.struct("opened", "thread_id"))["thread_id"].alias("latest")
    pairs = with_group_aggregates(
        reads, "client", F.count("*").alias("known"), latest_thread
    )
    pairs = pairs.withColumn("regular", F.col("known") >= MIN_THREADS_READ)
    if hold_out_latest:
        pairs = pairs.filter("NOT regular OR thread_id != latest")
        pairs = pairs.withColumn("known", F.expr("known - int(regular)"))
    return pairs.select("client", "thread_id", "regular", "known")


def _build_index_lookup(keys: DataFrame, index_col: str) -> LookupTable:
    indexed = with_exclusive_prefix_sum(
        keys.distinct(), [], keys.columns, F.lit(1), index_col
    )
    return LookupTable(indexed.withColumn(index_col, F.col(index_col).cast("int")))


def _fit_als(pairs: DataFrame, factors: int, iterations: int) -> ALSModel:
    """Fit ALS, down-weighting clients that read many threads so crawlers do not dominate the model."""
    block_count = pairs.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=factors,
        maxIter=iterations,
        regParam=1.0,
        implicitPrefs=True,
        alpha=40.0,
        seed=0,
    )
    return als.setNumBlocks(block_count).fit(
        pairs.withColumn("rating", 1 / F.sqrt("known"))
    )
