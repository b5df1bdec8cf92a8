"""Log data quality and service health reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR, MINUTE, floor_to_multiple, period_start
from footfall.functions.pages import normalize_endpoint
from footfall.functions.text import sha256_digest
from footfall.operators.boards import BoardLookup
from footfall.operators.lines import with_line_fields
from footfall.operators.ordering import with_previous_row, with_exclusive_prefix_sum
from footfall.operators.percentiles import exact_percentiles
from footfall.operators.requests import parse_requests, with_request_columns
from footfall.sources.feeds import MESSAGE_ID_COLUMNS
from footfall.storage.scratch import checkpoint

LATENCY_PERCENTILES = {"p50_millis": 50, "p95_millis": 95, "p99_millis": 99}
MIN_LOG_GAP_SECONDS = HOUR // 2


def line_filter_counts(lines: DataFrame, site: str, boards: BoardLookup) -> DataFrame:
    """Count the lines kept and dropped by each report filter, per file."""
    counts = (
        with_line_fields(lines, site)
        .groupBy("file_name", "board_id")
        .agg(
            F.count("*").alias("num"),
            F.count_if(~F.col("is_empty")).alias("non_empty"),
            F.count("ip").alias("has_ip"),
            F.count("article_url").alias("has_article"),
        )
    )
    filter_counts = boards.attach(counts, "left").selectExpr(
        "file_name",
        "num",
        """stack(5, 'non_empty', non_empty,
                    'has_ip', has_ip,
                    'has_article', has_article,
                    'has_board_id', IF(board_id IS NULL, 0, num),
                    'known_board', IF(id IS NULL, 0, num)) AS (filter_name, passed)""",
    )
    return filter_counts.groupBy("file_name", "filter_name").agg(
        F.sum("passed").alias("kept"), F.expr("sum(num - passed) AS dropped")
    )


def log_quality_audit(lines: DataFrame) -> DataFrame:
    """Count each file's blank, header, request and malformed lines, and its requests with quality issues.

    A request is a duplicate if the same line appears earlier in this file or in a file whose name
    sorts first. It is misfiled if the file is not the ``exYYMMDD.log`` for its date.
    """
    expected_file_name = "concat('ex', right(replace(string(day), '-'), 6), '.log')"
    conditions = {
        "num": "true",
        "blank_num": "trim(line) = ''",
        "header_num": "startswith(line, '#')",
        "request_num": "is_request",
        "misfiled_num": f"file_name != {expected_file_name}",
        "no_client_num": "is_request AND client IS NULL",
    }
    line_hash = F.when(F.col("is_request"), sha256_digest("line")).alias("text")
    by_hash = (
        with_request_columns(lines)
        .groupBy("file_name", line_hash)
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    first_file = F.min("file_name").over(Window.partitionBy("text"))
    by_hash = by_hash.withColumn(
        "is_original", F.isnotnull("text") & (F.col("file_name") == first_file)
    )
    by_file = by_hash.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in conditions),
        F.count_if("is_original").alias("originals"),
    )
    return by_file.selectExpr(
        "file_name",
        "num",
        "blank_num",
        "header_num",
        "request_num",
        "num - blank_num - header_num - request_num AS malformed_num",
        "request_num - originals AS repeated_num",
        "misfiled_num",
        "no_client_num",
    )


def feed_archive_reconcile(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile the feed against the archive, counting matched, missing and extra requests per request hour.

    A line that occurs a times in the archive and f times in the feed yields min(a, f) matches.
    Messages redelivered by the broker are deduplicated.
    """
    keys = period_start("requested_at", HOUR).alias("hour_start"), sha256_digest(
        "line"
    ).alias("text")
    archive_requests = parse_requests(archive).select(
        *keys, F.lit(True).alias("archived")
    )
    feed_requests = (
        parse_requests(messages).select(*MESSAGE_ID_COLUMNS, *keys).distinct()
    )
    by_hash = archive_requests.union(
        feed_requests.select("hour_start", "text", F.lit(False))
    ).groupBy("hour_start", "text")
    by_hash = by_hash.agg(
        F.expr("count_if(archived) AS kept"),
        F.expr("count_if(NOT archived) AS shipped"),
    )
    return by_hash.groupBy("hour_start").agg(
        F.expr("sum(kept) AS archive_num"),
        F.expr("sum(shipped) AS feed_num"),
        F.expr("sum(least(kept, shipped)) AS matched_num"),
        F.expr("sum(greatest(kept - shipped, 0)) AS missing_num"),
        F.expr("sum(greatest(shipped - kept, 0)) AS extra_num"),
    )


def log_silences(
    requests: DataFrame, min_seconds: int = MIN_LOG_GAP_SECONDS
) -> DataFrame:
    """Find gaps longer than ``min_seconds`` between consecutive requests, indicating an outage or data loss.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's bounds need sorting.
    """
    bucket_bounds = requests.groupBy(
        floor_to_multiple("second", min_seconds).alias("period")
    ).agg(F.min("second").alias("first_second"), F.max("second").alias("last_second"))
    gaps = with_previous_row(bucket_bounds, [], ["period"], ["last_second"]).selectExpr(
        "timestamp_seconds(previous.last_second) AS last_request_at",
        "timestamp_seconds(first_second) AS next_request_at",
        "first_second - previous.last_second AS silent_seconds",
    )
    return gaps.filter(F.col("silent_seconds") > min_seconds)


def server_peak_load(requests: DataFrame) -> DataFrame:
    """Return peak concurrency, when it was first reached, and peak bytes per minute for each hour with requests.

    Requests start on whole seconds, so peaks do too, and concurrency is the running sum of starts minus
    ends per second. Each request contributes just two deltas, even if it lasts for days.
    """
    duration_seconds = F.expr("(coalesce(millis, 0) + 999) div 1000 AS lasting")
    total_bytes = F.expr("coalesce(sum(bytes_sent), 0) AS bytes_sent")
    starts = checkpoint(
        requests.groupBy("second", duration_seconds).agg(
            F.count("*").alias("num"), total_bytes
        )
    )
    hour = floor_to_multiple("second", HOUR).alias("hour")
    # Emit a zero delta at the start of each hour to capture requests still in flight from earlier hours.
    deltas = starts.select("*", hour).selectExpr(
        "stack(3, second, num, second + lasting, -num, hour, 0L) AS (second, change)"
    )
    deltas = deltas.groupBy("second").agg(F.sum("change").alias("change"))
    peaks = (
        with_exclusive_prefix_sum(deltas, [], ["second"], F.col("change"), "earlier")
        .groupBy(hour)
        .agg(
            F.expr(
                "max(struct(earlier + change AS in_flight, -second AS earliness)) AS peak"
            )
        )
    )
    by_minute = starts.groupBy(hour, floor_to_multiple("second", MINUTE)).agg(
        F.sum("num").alias("num"), total_bytes
    )
    by_hour = by_minute.groupBy("hour").agg(
        F.sum("num").alias("num"), F.max("bytes_sent").alias("peak_minute_bytes")
    )
    return by_hour.join(peaks, "hour").selectExpr(
        "timestamp_seconds(hour) AS hour_start",
        "num",
        "peak.in_flight AS peak_in_flight",
        "timestamp_seconds(-peak.earliness) AS peak_at",
        "peak_minute_bytes",
    )


def endpoint_health(requests: DataFrame) -> DataFrame:
    """Return error counts, bytes sent and exact latency percentiles per day and endpoint."""
    keys = ["day", "endpoint"]
    endpoint_requests = requests.withColumn("endpoint", normalize_endpoint("path"))
    histogram = endpoint_requests.groupBy(*keys, "millis").agg(
        F.count("*").alias("num"),
        F.count_if("is_error").alias("errors"),
        F.expr("coalesce(sum(bytes_sent), 0) AS bytes_sent"),
    )
    histogram = checkpoint(histogram)
    totals = histogram.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("num", "errors", "bytes_sent"))
    )
    return totals.join(
        exact_percentiles(histogram, keys, "millis", LATENCY_PERCENTILES), keys, "left"
    )
