"""Audience reports: daily visitors, retention, concurrency, traffic sources and user agents.

All reports take the output of :func:`footfall.operators.requests.parse_requests`. A visitor is a
distinct non-null ``client``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR, MINUTE, floor_to_multiple
from footfall.functions.fields import visit_type
from footfall.functions.pages import extract_referrer_host, classify_traffic_source
from footfall.operators.agents import with_agent_family
from footfall.operators.ranking import count_by, with_rate
from footfall.operators.requests import filter_known_clients

ACTIVE_DAYS = 7
ONLINE_MINUTES = 15


def count_visitors() -> Column:
    """Return an aggregate expression for the exact distinct visitor count."""
    return F.count_distinct("client").alias("visitors")


def daily_pv_uv(requests: DataFrame) -> DataFrame:
    """Count requests, page views, and unique, new and weekly active visitors for each day with requests.

    A visitor counts as weekly active from each visit date until their next visit date or for seven
    days, whichever is sooner. These intervals do not overlap, so they can be aggregated before
    being exploded into days.
    """
    client_days = requests.groupBy("client", "day").agg(
        F.count("*").alias("num"), F.count_if("is_page").alias("page_views")
    )
    client_window = Window.partitionBy("client").orderBy("day")
    days_until_next = F.datediff(F.lead("day").over(client_window), "day")
    client_days = client_days.withColumns(
        {
            "is_new": F.lag("day").over(client_window).isNull(),
            "span": F.least(days_until_next, F.lit(ACTIVE_DAYS)),
        }
    )
    span_counts = client_days.groupBy("day", "span").agg(
        F.sum("num").alias("num"),
        F.sum("page_views").alias("page_views"),
        F.count("client").alias("visitors"),
        F.expr("count(client) FILTER (WHERE is_new) AS new_visitors"),
    )
    exploded_spans = span_counts.selectExpr(
        "*", "explode(sequence(0, span - 1)) AS later"
    )
    same_day_aggs = [
        F.expr(f"sum({name}) FILTER (WHERE later = 0) AS {name}")
        for name in ("num", "page_views", "visitors", "new_visitors")
    ]
    grouped_by_day = exploded_spans.groupBy(F.date_add("day", "later").alias("day"))
    return grouped_by_day.agg(
        *same_day_aggs, F.sum("visitors").alias("visitors_7d")
    ).filter("num IS NOT NULL")


def visitor_retention(requests: DataFrame) -> DataFrame:
    """Compute retained visitors and the retention rate by daily cohort and ``days_later``."""
    client_days = filter_known_clients(requests).select("client", "day").distinct()
    cohorts = client_days.withColumn(
        "cohort_day", F.min("day").over(Window.partitionBy("client"))
    )
    days_later = F.datediff("day", "cohort_day").cast("long").alias("days_later")
    retention_counts = cohorts.groupBy("cohort_day", days_later).agg(
        F.count("*").alias("visitors")
    )
    # Every cohort member is active on day 0, so the maximum count is the cohort size.
    with_cohort_size = retention_counts.withColumn(
        "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
    )
    return with_cohort_size.withColumn("rate", F.col("visitors") / F.col("cohort_size"))


def visitors_online(requests: DataFrame, minutes: int = ONLINE_MINUTES) -> DataFrame:
    """Count online visitors per minute. A client is online for ``minutes`` (at most 60) after a request.

    Each client's online minutes are encoded as one 60-bit mask per hour, so the shuffle has one row
    per client and hour instead of one per request and minute.
    """
    if not 1 <= minutes <= 60:
        raise ValueError(f"minutes must be 1 to 60, not {minutes}")
    online_mask = f"{2**minutes - 1}L"
    minute_offsets = filter_known_clients(requests).select(
        "client",
        floor_to_multiple("second", HOUR).alias("own_hour"),
        F.expr(f"int(pmod(second, {HOUR}) div {MINUTE}) AS place"),
    )
    masks = minute_offsets.selectExpr(
        "client",
        f"""stack(2, own_hour, shiftleft({online_mask}, place),
                     own_hour + {HOUR}, shiftright({online_mask}, 60 - place)) AS (hour, mask)""",
    )
    hourly_masks = (
        masks.filter("mask != 0")
        .groupBy("client", "hour")
        .agg(F.bit_or("mask").alias("mask"))
    )
    exploded_minutes = hourly_masks.selectExpr(
        "hour", "mask", "explode(sequence(0, 59)) AS place"
    )
    minute_start = F.expr(f"timestamp_seconds(hour + place * {MINUTE}) AS minute_start")
    return (
        exploded_minutes.filter("getbit(mask, place) = 1")
        .groupBy(minute_start)
        .agg(F.count("*").alias("visitors"))
    )


def traffic_cube(requests: DataFrame) -> DataFrame:
    """Aggregate requests, visitors and bytes over a cube of day, method and visit type (direct or referral).

    Rolled-up dimensions are null. Requests are pre-aggregated per visitor because the cube expands
    each input row into eight.
    """
    classified = requests.withColumn("type", visit_type("line"))
    client_totals = classified.groupBy("day", "method", "type", "client").agg(
        F.count("*").alias("num"), F.expr("coalesce(sum(bytes_sent), 0) AS bytes_sent")
    )
    return client_totals.cube("day", "method", "type").agg(
        F.sum("num").alias("num"),
        count_visitors(),
        F.sum("bytes_sent").alias("bytes_sent"),
    )


def referrer_sources(requests: DataFrame, site_host: str) -> DataFrame:
    """Aggregate traffic by referrer host and source: ``direct``, ``internal``, ``external`` or ``other``.

    ``asset_bytes`` is the number of bytes sent for images, scripts and downloads. For an external
    host, this is the bandwidth consumed by hotlinking.
    """
    with_referrer_host = requests.withColumn(
        "referrer_host", extract_referrer_host("referrer")
    )
    source = classify_traffic_source("referrer", "referrer_host", site_host).alias(
        "source"
    )
    return with_referrer_host.groupBy(source, "referrer_host").agg(
        F.count("*").alias("num"),
        count_visitors(),
        F.count_if("is_page").alias("page_views"),
        F.expr("coalesce(sum(IF(is_page, 0, bytes_sent)), 0) AS asset_bytes"),
    )


def agent_family_share(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute requests, visitors and request share per user agent family, which is null if unknown."""
    agent_counts = count_by(requests, "agent", "client")
    grouped_by_family = with_agent_family(agent_counts, rules).groupBy(
        "agent_family", "robot"
    )
    return with_rate(grouped_by_family.agg(F.sum("num").alias("num"), count_visitors()))
