"""Geographic traffic reports. Log lines are pre-aggregated by IP before the geolocation lookup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR, period_start
from footfall.functions.fields import extract_board_id, extract_ip, ip_to_long
from footfall.operators.boards import BoardLookup
from footfall.operators.lines import (
    count_lines_by_ip,
    compute_and_drop_nulls,
    with_line_fields,
)
from footfall.operators.lookup import aggregate_for_skew_join
from footfall.operators.ranges import RangeIndex, find_range_gaps
from footfall.operators.ranking import count_by, top_k, sum_counts_by, with_rate
from footfall.storage.scratch import checkpoint

TOP_BOARDS = 3


def with_region(ranges: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``region_name`` and ``domestic`` by longest-prefix match of each location on ``place_prefix``.

    Each distinct location is exploded into its prefixes, which makes the match an equi-join.
    """
    prefixes = (
        ranges.select("location")
        .distinct()
        .selectExpr(
            "location",
            "explode(transform(sequence(0, length(location)), n -> left(location, n))) AS place_prefix",
        )
    )
    longest_match = F.max_by(
        F.struct("region_name", "domestic"), F.length("place_prefix")
    )
    location_regions = aggregate_for_skew_join(
        prefixes.join(regions, "place_prefix"),
        "location",
        longest_match.alias("region"),
    )
    return ranges.join(
        location_regions.select("location", "region.*"), "location", "left"
    )


def region_share(lines: DataFrame, ranges: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute line count and share per region, and the share of its ``scope``: domestic, foreign or unknown."""
    index = RangeIndex(with_region(ranges, regions).drop("location"))
    scope = F.expr(
        "CASE WHEN domestic THEN 'domestic' WHEN NOT domestic THEN 'foreign' ELSE 'unknown' END"
    )
    counts = sum_counts_by(
        index.locate(count_lines_by_ip(lines)), scope.alias("scope"), "region_name"
    )
    total = counts.select(F.sum("num")).scalar()
    scope_total = F.sum("num").over(Window.partitionBy("scope"))
    return counts.withColumn("scope_num", scope_total).select(
        *counts.columns,
        (F.col("num") / total).alias("rate"),
        (F.col("scope_num") / total).alias("scope_rate"),
    )


def hourly_location_share(requests: DataFrame, ranges: RangeIndex) -> DataFrame:
    """Compute each location's request count and share per hour. Unknown locations are null."""
    hour_start = period_start("requested_at", HOUR).alias("hour_start")
    geolocated = ranges.locate(
        count_by(requests.withColumn("ip", extract_ip("line")), hour_start, "ip")
    )
    return with_rate(
        sum_counts_by(geolocated, "hour_start", "location"), ["hour_start"]
    )


def range_gap_traffic(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the log lines and distinct IPs in every gap between the disjoint ``ranges``."""
    gaps = checkpoint(find_range_gaps(ranges))
    ip_counts = sum_counts_by(
        count_lines_by_ip(lines), ip_to_long("ip").alias("number")
    )
    traffic = RangeIndex(gaps).attach(ip_counts, F.col("number")).groupBy("start_num")
    traffic = traffic.agg(F.sum("num").alias("num"), F.count("*").alias("addresses"))
    report = gaps.join(traffic, "start_num", "left").fillna(0, ["num", "addresses"])
    return report.withColumnsRenamed({"start_num": "gap_start", "end_num": "gap_end"})


def top_boards_by_location(
    lines: DataFrame, ranges: RangeIndex, boards: BoardLookup, k: int = TOP_BOARDS
) -> DataFrame:
    """Return the ``k`` most visited boards per location, excluding unknown boards and locations."""
    visits = compute_and_drop_nulls(
        lines, board_id=extract_board_id("line")
    ).withColumn("ip", extract_ip("line"))
    counts = count_by(visits, "ip", "board_id")
    location_counts = sum_counts_by(
        ranges.locate(counts).filter("location IS NOT NULL"), "location", "board_id"
    )
    known_board_counts = boards.attach(location_counts).select(
        "location", "id", "name", "num"
    )
    return top_k(known_board_counts, k, [F.desc("num"), "id"], ["location"])


def visitor_profiles(
    lines: DataFrame, site: str, ranges: RangeIndex, boards: BoardLookup
) -> DataFrame:
    """Profile each IP: total and direct line counts, location, distinct articles and top known board.

    A single scan counts each IP's lines by board and by article, and a second aggregation combines
    both grouping sets.
    """
    hits = compute_and_drop_nulls(
        with_line_fields(lines, site).drop("ip"), ip=extract_ip("line")
    )
    counts = hits.groupingSets(
        [["ip", "board_id"], ["ip", "article_url"]], "ip", "board_id", "article_url"
    ).agg(
        (F.grouping("board_id") == 0).alias("by_board"),
        F.count("*").alias("num"),
        F.count_if(F.col("visit_type") == "direct").alias("direct_num"),
    )
    profiles = (
        boards.attach(counts, "left")
        .groupBy("ip")
        .agg(
            F.expr("sum(num) FILTER (WHERE by_board) AS num"),
            F.expr("sum(direct_num) FILTER (WHERE by_board) AS direct_num"),
            F.count("article_url").alias("articles"),
            F.expr(
                "min_by(id, struct(-num, id)) FILTER (WHERE id IS NOT NULL) AS top_board_id"
            ),
        )
    )
    geolocated = ranges.locate(profiles)
    return geolocated.select(
        "ip", "num", "location", "direct_num", "articles", "top_board_id"
    )
