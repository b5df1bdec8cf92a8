"""Security reports that detect request floods, scrapers and groups of linked IP addresses."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR, MINUTE, floor_to_multiple, period_start
from footfall.functions.fields import extract_ip, extract_first_match, ip_to_long
from footfall.functions.pages import LOGIN_PATH
from footfall.operators.graphs import connected_components
from footfall.operators.lines import compute_and_drop_nulls
from footfall.operators.lookup import with_group_aggregates
from footfall.operators.ranking import count_by, top_k, sum_counts_by
from footfall.operators.requests import (
    filter_known_clients,
    prefilter_by_substring,
    filter_thread_reads,
)
from footfall.operators.sessions import (
    partial_session_aggregates,
    group_into_sessions,
    build_partial_sessions,
    session_aggregates,
)
from footfall.operators.similarity import find_similar_sets
from footfall.reports.traffic import TOP_ADDRESSES
from footfall.storage.scratch import checkpoint

ATTACK_FACTOR = 5
BLOCK_SIZE = 256
RATE_LIMITS = (5, 10, 20, 50, 100, 200)


def attack_suspects(
    requests: DataFrame, factor: float = ATTACK_FACTOR, k: int = TOP_ADDRESSES
) -> DataFrame:
    """Return the top ``k`` clients for each minute whose request count exceeds ``factor`` times the median."""
    minute_start = period_start("requested_at", MINUTE).alias("minute_start")
    client_counts = checkpoint(count_by(requests, minute_start, "client"))
    minute_counts = sum_counts_by(client_counts, "minute_start").withColumnRenamed(
        "num", "minute_num"
    )

    # n requests produce fewer than sqrt(2n) distinct per-minute totals, so this histogram stays small.
    histogram = minute_counts.groupBy("minute_num").count()
    cumulative_count = F.sum("count").over(Window.orderBy("minute_num"))
    median_split = histogram.withColumn(
        "upper", 2 * cumulative_count >= F.sum("count").over(Window.partitionBy())
    )
    median = median_split.filter("upper").select(F.min("minute_num")).scalar()

    spike_minutes = minute_counts.filter(F.col("minute_num") > factor * median)
    top_clients = top_k(
        filter_known_clients(client_counts),
        k,
        [F.desc("num"), "client"],
        ["minute_start"],
    )
    suspects = top_clients.join(spike_minutes, "minute_start")
    return suspects.select("minute_start", "client", "num", "minute_num", "rank_no")


def ip_peak_rates(requests: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return each client's peak request count within ``window_seconds`` and when it was first reached.

    The sliding window sums per-second counts, partitioned by time block. Counts near the end of a
    block are replicated into the next one, so windows that cross the boundary are complete.
    """
    block_seconds = max(HOUR, window_seconds)
    overlap = window_seconds - 1
    counts = count_by(filter_known_clients(requests), "client", "second")
    block_starts = F.sequence(
        floor_to_multiple("second", block_seconds),
        F.col("second") + overlap,
        F.lit(block_seconds),
    )
    replicated_counts = counts.select(
        "*", F.posexplode(block_starts).alias("lent", "block")
    )
    sliding_window = (
        Window.partitionBy("client", "block")
        .orderBy("second")
        .rangeBetween(-overlap, 0)
    )
    rolling_counts = replicated_counts.withColumn(
        "load", F.sum("num").over(sliding_window)
    ).filter("lent = 0")
    return rolling_counts.groupBy("client").agg(
        F.sum("num").alias("num"),
        F.max("load").alias("peak_num"),
        F.expr("timestamp_seconds(max_by(second, struct(`load`, -second))) AS peak_at"),
    )


def rate_limit_impact(
    requests: DataFrame, labels: DataFrame, limits: Sequence[int] = RATE_LIMITS
) -> DataFrame:
    """Simulate per-client rate limits over fixed one-minute windows, counting rejected requests and affected clients.

    ``labels`` has one ``(client, label)`` row for each client labeled abusive or harmless.
    """
    minute_counts = (
        filter_known_clients(requests)
        .groupBy("client", floor_to_multiple("second", MINUTE))
        .count()
    )
    counts_with_limits = minute_counts.withColumn(
        "per_minute", F.explode(F.lit(sorted(set(limits))).cast("array<bigint>"))
    )
    rejected_counts = counts_with_limits.groupBy("client", "per_minute").agg(
        F.expr("sum(greatest(count - per_minute, 0)) AS refused")
    )
    return (
        rejected_counts.join(labels, "client", "left")
        .groupBy("per_minute")
        .agg(
            F.sum("refused").alias("refused_num"),
            F.expr("count_if(refused > 0) AS clients_hit"),
            F.expr("count_if(refused > 0 AND label) AS abusive_hit"),
            F.expr("count_if(refused > 0 AND NOT label) AS harmless_hit"),
        )
    )


def login_bursts(
    requests: DataFrame, min_attempts: int = 10, idle_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Detect brute-force logins: bursts of login POSTs from one client with no gap over ``idle_seconds``."""
    logins = filter_known_clients(prefilter_by_substring(requests, LOGIN_PATH))
    attempts = logins.filter(f"method = 'POST' AND path = '{LOGIN_PATH}'")
    partial_sessions = build_partial_sessions(
        attempts,
        idle_seconds,
        *partial_session_aggregates(),
        F.count_if("is_error").alias("errors"),
    )
    sessions = group_into_sessions(partial_sessions, idle_seconds).agg(
        *session_aggregates(), F.sum("errors").alias("errors")
    )
    bursts = sessions.filter(F.col("num") >= min_attempts)
    return bursts.selectExpr(
        "client", "started_at", "ended_at", "num AS attempts", "errors"
    )


def suspicious_subnets(requests: DataFrame, k: int = TOP_ADDRESSES) -> DataFrame:
    """Return each day's top ``k`` /24 subnets by number of active IP addresses."""
    ip_requests = compute_and_drop_nulls(requests, ip=extract_ip("line")).withColumn(
        "number", ip_to_long("ip")
    )
    subnets = ip_requests.groupBy(
        "day", floor_to_multiple("number", BLOCK_SIZE).alias("block_start")
    ).agg(F.count_distinct("number").alias("addresses"), F.count("*").alias("num"))
    return top_k(
        subnets, k, [F.desc("addresses"), F.desc("num"), "block_start"], ["day"]
    )


def similar_scrapers(
    requests: DataFrame,
    min_threads: int = 10,
    min_similarity: Fraction = Fraction(7, 10),
) -> DataFrame:
    """Find client pairs that read nearly the same threads, suggesting one scraper using several IP addresses."""
    reads = filter_thread_reads(requests).selectExpr(
        "client AS owner", "thread_id AS item"
    )
    pairs = find_similar_sets(reads, min_threads, min_similarity)
    return pairs.withColumnsRenamed({"owner_a": "client_a", "owner_b": "client_b"})


def linked_address_groups(requests: DataFrame) -> DataFrame:
    """Group clients that are linked, directly or transitively, by shared session tokens.

    Every client with a token gets its component's minimum client as ``group_id``, plus the group size.
    Edges connect each client only to the minimum client for a token, avoiding all-pairs edges.
    """
    token = extract_first_match("referrer", "[?&]sid=([0-9a-f]+)", 1)
    sid_requests = filter_known_clients(prefilter_by_substring(requests, "sid="))
    client_tokens = checkpoint(
        compute_and_drop_nulls(sid_requests, token=token)
        .selectExpr("token", "client AS src")
        .distinct()
    )
    members = connected_components(
        with_group_aggregates(client_tokens, "token", F.min("src").alias("dst"))
    )
    return members.selectExpr(
        "node AS client", "component AS group_id", "size AS group_size"
    )
