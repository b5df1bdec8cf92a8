"""Sequential pattern mining of frequent navigation routes within sessions."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import floor_to_multiple
from footfall.functions.pages import normalize_endpoint
from footfall.operators.lookup import estimate_row_bytes, with_join_hint
from footfall.operators.requests import filter_known_clients
from footfall.operators.sessions import (
    SESSION_TIMEOUT_SECONDS,
    with_previous_in_session,
)
from footfall.storage.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    create_scratch_dir,
    materialize_with_metrics,
    materialize,
)

# Number of steps by which routes are extended in each pass. Does not affect the result.
_STEPS_PER_PASS = 8


def frequent_visit_routes(
    requests: DataFrame,
    support_denominator: int = 1000,
    min_visits: int = 5,
    idle_seconds: int = SESSION_TIMEOUT_SECONDS,
) -> DataFrame:
    """Find routes that occur in at least ``1 / support_denominator`` of all sessions and at least ``min_visits``.

    A route is a sequence of two or more consecutive steps, with no maximum length. A step is a page's
    endpoint, with consecutive duplicates collapsed. Every contiguous subsequence of a frequent route is
    also frequent (the Apriori property), so each pass extends only occurrences of routes that were
    frequent at the previous pass's maximum length. Entire sessions never need to be collected.
    """
    steps, session_count = _number_session_steps(requests, idle_seconds)
    lookahead = checkpoint(_collect_lookahead_steps(steps))
    scratch_dir = create_scratch_dir(requests.sparkSession)
    results = []
    frontier = lookahead.withColumn("route", F.lit(None).cast("string"))
    for prefix_length in count(0, _STEPS_PER_PASS):
        candidates = frontier.withColumn(
            "more", F.expr("explode(sequence(1, size(ahead)))")
        ).selectExpr(
            "client",
            "visit_no",
            "place + more AS place",
            "concat_ws(' ', route, slice(ahead, 1, more)) AS route",
            f"{prefix_length}L + more AS route_length",
        )
        counts = candidates.groupBy("route", "route_length").agg(
            F.count_distinct("client", "visit_no").alias("visits")
        )
        frequent = counts.filter(
            f"visits * {support_denominator} >= {session_count} AND visits >= {min_visits}"
        )
        is_extendable = F.col("route_length") == prefix_length + _STEPS_PER_PASS
        frequent, metrics = materialize_with_metrics(
            frequent,
            f"{scratch_dir}/routes-{prefix_length}",
            size=F.sum(F.when(is_extendable, estimate_row_bytes(frequent))),
        )
        results.append(frequent.filter("route_length > 1"))
        if not metrics["size"]:
            return reduce(DataFrame.union, results).withColumn(
                "rate", F.col("visits") / max(session_count, 1)
            )
        prefixes = with_join_hint(
            frequent.filter(is_extendable).select("route"), metrics["size"]
        )
        occurrences = candidates.filter(is_extendable).join(
            prefixes, "route", "left_semi"
        )
        frontier = materialize(
            occurrences.join(lookahead, ["client", "visit_no", "place"]),
            f"{scratch_dir}/open-{prefix_length}",
        )


def _number_session_steps(
    requests: DataFrame, idle_seconds: int
) -> tuple[DataFrame, int]:
    """Return ``(client, visit_no, place, step)`` rows, numbered consecutively by ``place``, and the session count.

    Steps are numbered within time buckets of ``idle_seconds``, so a client's bucket never spans two sessions.
    """
    views = filter_known_clients(requests).filter("is_page")
    views = views.select(
        "client", "second", "line_id", normalize_endpoint("path").alias("step")
    )
    steps = with_previous_in_session(views, ["step"], idle_seconds).filter(
        "NOT step <=> previous.step"
    )
    steps = steps.withColumns(
        {
            "opens": F.isnull("previous"),
            "period": floor_to_multiple("second", idle_seconds),
        }
    )
    steps, metrics = checkpoint_with_metrics(
        steps.drop("previous"), visits=F.count_if("opens")
    )

    running_window = Window.partitionBy("client").orderBy("period")
    buckets = steps.groupBy("client", "period").agg(
        F.count("*").alias("size"), F.count_if("opens").alias("opened")
    )
    buckets = buckets.withColumns(
        {
            "visit_no": F.sum("opened").over(running_window),
            "before": F.sum("size").over(running_window) - F.col("size"),
        }
    )
    position_in_bucket = F.row_number().over(
        Window.partitionBy("client", "period").orderBy("second", "line_id")
    )
    position = (F.col("before") + position_in_bucket).alias("place")
    return (
        steps.join(buckets, ["client", "period"]).select(
            "client", "visit_no", position, "step"
        ),
        metrics["visits"],
    )


def _collect_lookahead_steps(steps: DataFrame) -> DataFrame:
    """Collect up to ``_STEPS_PER_PASS`` steps starting at each position. Each block overlaps the start of the next."""
    block_size = 64 * _STEPS_PER_PASS
    overlap = _STEPS_PER_PASS - 1
    block_ids = F.expr(
        f"explode(sequence((place - {overlap}) div {block_size}, place div {block_size}))"
    )
    lookahead_window = (
        Window.partitionBy("client", "visit_no", "block")
        .orderBy("place")
        .rowsBetween(0, overlap)
    )
    lookahead = steps.withColumn("block", block_ids).withColumn(
        "ahead", F.collect_list("step").over(lookahead_window)
    )
    return lookahead.filter(f"block = place div {block_size}").select(
        "client", "visit_no", "place", "ahead"
    )
