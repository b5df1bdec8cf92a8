"""Session (visit) reports. Requests within the same second are ordered by ``line_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import floor_to_multiple
from footfall.functions.pages import (
    FORUM_PATH,
    SEARCH_PATH,
    normalize_endpoint,
    extract_referrer_host,
    classify_traffic_source,
)
from footfall.operators.percentiles import exact_percentiles
from footfall.operators.ranking import count_by
from footfall.operators.requests import filter_known_clients
from footfall.operators.sessions import (
    SESSION_TIMEOUT_SECONDS,
    partial_session_aggregates,
    group_into_sessions,
    build_partial_sessions,
    session_aggregates,
    with_previous_in_session,
)
from footfall.storage.scratch import checkpoint

_IS_FORUM_POST = f"method = 'POST' AND path = '{FORUM_PATH}'"


def visit_sessions(
    requests: DataFrame, idle_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Return one row per session, including its entry referrer."""
    return _visits(requests, idle_seconds).drop("posted")


def visit_sources(
    requests: DataFrame, site_host: str, idle_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Summarize session engagement per traffic source and referrer host: page views, duration and posting."""
    sessions = _visits(requests, idle_seconds).withColumn(
        "referrer_host", extract_referrer_host("entry_referrer")
    )
    source = classify_traffic_source(
        "entry_referrer", "referrer_host", site_host
    ).alias("source")
    return sessions.groupBy(source, "referrer_host").agg(
        F.count("*").alias("visits"),
        F.avg("page_views").alias("mean_page_views"),
        F.avg(F.unix_seconds("ended_at") - F.unix_seconds("started_at")).alias(
            "mean_seconds"
        ),
        F.count_if("posted").alias("posting_visits"),
    )


def _visits(requests: DataFrame, idle_seconds: int) -> DataFrame:
    partial_sessions = build_partial_sessions(
        filter_known_clients(requests),
        idle_seconds,
        *partial_session_aggregates(),
        F.min(F.struct("second", "line_id", "referrer")).alias("entry"),
        F.expr(f"bool_or({_IS_FORUM_POST}) AS posted"),
    )
    sessions = group_into_sessions(partial_sessions, idle_seconds).agg(
        *session_aggregates(),
        F.min("entry")["referrer"].alias("entry_referrer"),
        F.bool_or("posted").alias("posted"),
    )
    return sessions.drop("visit_no")


def landing_exit_pages(
    requests: DataFrame, idle_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Return views, landings, exits, bounces and bounce rate per page.

    Sessions are built from page requests only. A single scan produces both partial sessions and view counts.
    """
    views = (
        filter_known_clients(requests)
        .filter("is_page")
        .select(
            "client",
            "path",
            floor_to_multiple("second", idle_seconds).alias("period"),
            F.struct("second", "line_id", "path").alias("view"),
        )
    )
    counts = views.groupingSets(
        [["client", "period"], ["path"]], "client", "period", "path"
    )
    counts = checkpoint(
        counts.agg(
            F.count("*").alias("num"),
            F.min("view").alias("entry"),
            F.max("view").alias("exit"),
        )
    )
    partial_sessions = counts.filter("client IS NOT NULL").selectExpr(
        "*", "entry.second AS first_second", "exit.second AS last_second"
    )
    sessions = group_into_sessions(partial_sessions, idle_seconds).agg(
        F.sum("num").alias("num"),
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
    )
    landings_exits = sessions.selectExpr(
        """stack(2, entry.path, 0L, 1L, 0L, IF(num = 1, 1L, 0L),
                    exit.path, 0L, 0L, 1L, 0L) AS (path, views, landings, exits, bounces)"""
    )
    view_counts = counts.filter("client IS NULL").selectExpr(
        "path", "num", "0L", "0L", "0L"
    )
    page_stats = (
        landings_exits.union(view_counts)
        .groupBy("path")
        .agg(*(F.sum(name).alias(name) for name in landings_exits.columns[1:]))
    )
    return page_stats.withColumn("bounce_rate", F.try_divide("bounces", "landings"))


def page_dwell_times(
    requests: DataFrame, idle_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute the exact median and 90th percentile of dwell time (seconds until the next page) per endpoint.

    The last page of a session has no next page, so it is excluded from ``timed_views``.
    """
    views = filter_known_clients(requests).filter("is_page")
    views = views.select(
        "client", "second", "line_id", normalize_endpoint("path").alias("endpoint")
    )
    transitions = with_previous_in_session(views, ["endpoint"], idle_seconds).filter(
        "previous IS NOT NULL"
    )
    dwell_times = transitions.selectExpr(
        "previous.endpoint", "second - previous.second AS seconds"
    )
    histogram = checkpoint(count_by(dwell_times, "endpoint", "seconds"))
    percentiles = exact_percentiles(
        histogram, ["endpoint"], "seconds", {"p50_seconds": 50, "p90_seconds": 90}
    )
    return (
        histogram.groupBy("endpoint")
        .agg(F.sum("num").alias("timed_views"))
        .join(percentiles, "endpoint")
    )


def search_funnel(requests: DataFrame) -> DataFrame:
    """Count visitors at each funnel step (search, read a thread, post) for each day with a search.

    Each step must occur strictly after the previous one, on the same day. A visitor's read times
    are collected into a set of seconds, which is bounded at 86,400 entries per day.
    """
    events = filter_known_clients(requests).selectExpr(
        "client",
        "day",
        f"IF(path = '{SEARCH_PATH}', second, NULL) AS searched",
        "IF(thread_id IS NOT NULL, second, NULL) AS opened",
        f"IF({_IS_FORUM_POST}, second, NULL) AS posted",
    )
    daily_activity = (
        events.dropna("all", subset=["searched", "opened", "posted"])
        .groupBy("client", "day")
        .agg(
            F.min("searched").alias("first_search"),
            F.collect_set("opened").alias("read_times"),
            F.max("posted").alias("last_post"),
        )
    )
    searchers = daily_activity.filter("first_search IS NOT NULL").selectExpr(
        "*",
        "array_min(filter(read_times, opened -> opened > first_search)) AS first_read",
    )
    return searchers.groupBy("day").agg(
        F.count("*").alias("searchers"),
        F.count("first_read").alias("readers"),
        F.expr("count_if(last_post > first_read) AS posters"),
    )
