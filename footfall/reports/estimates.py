"""Approximate reports from mergeable sketches: only summaries of bounded size are shuffled.

Sketches are merged in two stages, first within buckets of input partitions and then across buckets,
so that no single task receives a sketch from every partition.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR, period_start
from footfall.functions.fields import extract_board_id, extract_ip, extract_url
from footfall.operators.boards import BoardLookup
from footfall.operators.lines import compute_and_drop_nulls
from footfall.operators.lookup import estimate_row_bytes, with_join_hint
from footfall.operators.pairs import generate_all_pairs
from footfall.operators.requests import filter_known_clients
from footfall.reports.quality import LATENCY_PERCENTILES
from footfall.storage.scratch import checkpoint_with_metrics

# A theta sketch of 2^14 entries takes 128 KB. It is exact up to that many values, and beyond that
# has a standard error of 0.8%.
SKETCH_BITS = 14

# A KLL quantile sketch of this size is exact up to that many values, and beyond that has a rank
# error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2048

_MERGE_GROUPS = 256


def _group_by_partition_bucket(df: DataFrame, *keys: Column | str) -> GroupedData:
    return df.groupBy(
        *keys, (F.spark_partition_id() % _MERGE_GROUPS).alias("task_group")
    )


def _build_theta_sketches(
    df: DataFrame, key_column: str, value_column: str
) -> DataFrame:
    """Compute the row count ``num`` and a theta ``sketch`` of ``value_column`` per ``key_column``."""
    partial_sketches = _group_by_partition_bucket(df, key_column).agg(
        F.count("*").alias("num"),
        F.theta_sketch_agg(value_column, SKETCH_BITS).alias("sketch"),
    )
    return partial_sketches.groupBy(key_column).agg(
        F.sum("num").alias("num"),
        F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"),
    )


def daily_visitor_sketches(requests: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of known clients per ``day``, with their request count as ``num``."""
    return _build_theta_sketches(filter_known_clients(requests), "day", "client")


def unique_visitors(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into requests and estimated visitors per day, week (from Monday) and overall."""
    periods = sketches.selectExpr(
        "*",
        """stack(3, 'day', day, 'week', date_sub(day, weekday(day)), 'all', date(NULL))
           AS (period, start)""",
    )
    return (
        periods.groupBy("period", "start")
        .agg(
            F.expr("coalesce(start, min(day)) AS period_start"),
            F.sum("num").alias("num"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "visitors"
            ),
        )
        .drop("start")
    )


def heavy_urls(
    lines: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find heavy-hitter URLs in one pass using a frequent-items sketch.

    Each ``num`` is within ``error * total`` of the true count, where ``total`` is the number of lines
    with a URL. Every URL with a share of at least ``min_share`` is reported, and none with a share
    below ``min_share - 2 * error``.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be positive and less than half of min_share")
    max_items_tracked = ceil(4 / error)
    max_results = ceil(1 / (min_share - 2 * error))
    urls = compute_and_drop_nulls(lines, url=extract_url("line"))
    partial_sketches = _group_by_partition_bucket(urls).agg(
        F.expr(f"approx_top_k_accumulate(url, {max_items_tracked}) AS sketch"),
        F.count("*").alias("num"),
    )
    # Group by a constant so that empty input yields no rows: combining zero sketches raises an error.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("num").alias("total"),
    )
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_results}))", "total"
    )
    return candidates.toDF("url", "num", "total").filter(
        F.col("num") >= (min_share - error) * F.col("total")
    )


def latency_quantiles(requests: DataFrame) -> DataFrame:
    """Count requests that have a response time and estimate their p50, p95 and p99 latency per hour."""
    hour_start = period_start("requested_at", HOUR).alias("hour_start")
    partial_sketches = _group_by_partition_bucket(
        requests.filter("millis IS NOT NULL"), hour_start
    ).agg(
        F.count("*").alias("num"),
        F.expr(f"kll_sketch_agg_bigint(millis, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    hourly_sketches = partial_sketches.groupBy("hour_start").agg(
        F.sum("num").alias("num"),
        F.expr(f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    quantiles = [
        f"kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) AS {name}"
        for name, percentile in LATENCY_PERCENTILES.items()
    ]
    return hourly_sketches.selectExpr("hour_start", "num", *quantiles)


def board_overlap(lines: DataFrame, boards: BoardLookup) -> DataFrame:
    """Estimate the union and intersection sizes of visitor IPs for each pair of visited boards.

    The log is reduced to one sketch per board, so the cost of pairing depends only on the board table.
    """
    visits = boards.attach(
        compute_and_drop_nulls(lines, board_id=extract_board_id("line"))
    )
    sketches = _build_theta_sketches(
        compute_and_drop_nulls(visits, ip=extract_ip("line")), "id", "ip"
    )
    sketches = sketches.select(
        "id", "sketch", F.theta_sketch_estimate("sketch").alias("visitors")
    )
    sketches, metrics = checkpoint_with_metrics(
        sketches, boards=F.count("*"), size=F.sum(estimate_row_bytes(sketches))
    )

    pairs = generate_all_pairs(sketches, "id", metrics["boards"]).toDF("id_a", "id_b")
    # The ID pairs are small but intersecting sketches is expensive, so repartition to use all cores.
    pairs = pairs.repartition(
        lines.sparkSession.sparkContext.defaultParallelism, "id_a", "id_b"
    )
    for suffix in "ab":
        renamed_sketches = sketches.toDF(
            *(f"{name}_{suffix}" for name in sketches.columns)
        )
        pairs = pairs.join(
            with_join_hint(renamed_sketches, metrics["size"]), f"id_{suffix}"
        )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    pairs = pairs.withColumn(
        "both_visitors", F.least(intersection_size, "visitors_a", "visitors_b")
    )
    return pairs.selectExpr(
        "id_a",
        "id_b",
        "visitors_a + visitors_b - both_visitors AS either_visitors",
        "both_visitors",
    )
