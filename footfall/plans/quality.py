"""Log data quality and site health queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql
from footfall.plans.data_set import SITE, DataSet
from footfall.reports import quality


def line_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines each report filter keeps and drops, per log file."""
    dataset = DataSet(spark, sf_dir)
    return quality.line_filter_counts(dataset.lines(), SITE, dataset.board_index())


LINE_FILTER_SQL = f"""
WITH tested AS (
    SELECT file_name, line != '' AS non_empty, {sql.IP} IS NOT NULL AS has_ip,
           {sql.ARTICLE_URL} IS NOT NULL AS has_article, {sql.BOARD_ID} IS NOT NULL AS has_board_id,
           id IS NOT NULL AS known_board
    FROM access_log LEFT JOIN {sql.BOARDS} ON id = {sql.BOARD_ID})
SELECT file_name, filter_name, count(*) FILTER (passed) AS kept, count(*) FILTER (NOT passed) AS dropped
FROM tested UNPIVOT (passed FOR filter_name IN (non_empty, has_ip, has_article, has_board_id, known_board))
GROUP BY ALL"""


def log_quality_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count blank, header, malformed, duplicate and misfiled lines per log file."""
    return quality.log_quality_audit(DataSet(spark, sf_dir).lines())


LOG_QUALITY_AUDIT_SQL = f"""
WITH r AS (
    SELECT line_id, day, client, row_number() OVER (PARTITION BY line ORDER BY file_name, line_id) AS nth
    FROM {sql.REQUESTS})
SELECT file_name, count(*) AS num, count(*) FILTER (regexp_full_match(line, ' *')) AS blank_num,
       count(*) FILTER (line LIKE '#%') AS header_num, count(day) AS request_num,
       num - blank_num - header_num - request_num AS malformed_num,
       count(*) FILTER (nth > 1) AS repeated_num,
       count(*) FILTER (file_name != strftime(day, 'ex%y%m%d.log')) AS misfiled_num,
       count(day) FILTER (client IS NULL) AS no_client_num
FROM access_log LEFT JOIN r USING (line_id) GROUP BY file_name"""


def feed_archive_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the live feed with the archive by hour to find missing or duplicate lines."""
    dataset = DataSet(spark, sf_dir)
    return quality.feed_archive_reconcile(
        dataset.lines(), dataset.table("log_messages")
    )


FEED_ARCHIVE_RECONCILE_SQL = f"""
SELECT date_trunc('hour', requested_at) AS hour_start,
       coalesce(sum(archived), 0)::BIGINT AS archive_num, coalesce(sum(fed), 0)::BIGINT AS feed_num,
       sum(least(coalesce(archived, 0), coalesce(fed, 0)))::BIGINT AS matched_num,
       archive_num - matched_num AS missing_num, feed_num - matched_num AS extra_num
FROM (SELECT requested_at, line, count(*) AS archived FROM {sql.REQUESTS} GROUP BY ALL)
FULL JOIN (SELECT requested_at, line, count(*) AS fed FROM {sql.requests(sql.MESSAGES)} GROUP BY ALL)
    USING (requested_at, line)
GROUP BY hour_start"""


def endpoint_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute error counts, bytes sent and exact latency percentiles per day and endpoint."""
    return quality.endpoint_health(DataSet(spark, sf_dir).requests())


ENDPOINT_HEALTH_SQL = f"""
SELECT * EXCLUDE (times),
       times[(len(times) * 50 + 99) // 100] AS p50_millis,
       times[(len(times) * 95 + 99) // 100] AS p95_millis,
       times[(len(times) * 99 + 99) // 100] AS p99_millis
FROM (SELECT day, regexp_replace(path, '[0-9]+', 'N', 'g') AS endpoint, count(*) AS num,
             count(*) FILTER (status > 0) AS errors, coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
             list(millis ORDER BY millis) FILTER (millis IS NOT NULL) AS times
      FROM {sql.REQUESTS} GROUP BY ALL)"""


def server_peak_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each hour's peak concurrent requests and peak bytes per minute, for capacity planning."""
    return quality.server_peak_load(DataSet(spark, sf_dir).requests())


SERVER_PEAK_LOAD_SQL = f"""
WITH r AS (SELECT *, date_trunc('hour', requested_at) AS hour_start FROM {sql.REQUESTS}),
loads AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant)::BIGINT AS in_flight
    FROM (SELECT second * 1000 AS instant, 1 AS change FROM r WHERE millis > 0
          UNION ALL SELECT second * 1000 + millis, -1 FROM r WHERE millis > 0
          UNION ALL SELECT epoch_ms(hour_start), 0 FROM r)
    GROUP BY instant),
peaks AS (
    SELECT date_trunc('hour', epoch_ms(instant)) AS hour_start, max(in_flight) AS peak_in_flight,
           epoch_ms(arg_max(instant, (in_flight, -instant))) AS peak_at
    FROM loads GROUP BY ALL)
SELECT hour_start, sum(num)::BIGINT AS num, peak_in_flight, peak_at, max(sent)::BIGINT AS peak_minute_bytes
FROM (SELECT hour_start, count(*) AS num, coalesce(sum(bytes_sent), 0) AS sent
      FROM r GROUP BY hour_start, date_trunc('minute', requested_at))
JOIN peaks USING (hour_start) GROUP BY ALL"""


def log_silences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of over 30 minutes in the archive, which suggest an outage or data loss."""
    return quality.log_silences(DataSet(spark, sf_dir).requests())


LOG_SILENCES_SQL = f"""
SELECT lag(requested_at) OVER (ORDER BY second) AS last_request_at, requested_at AS next_request_at,
       second - lag(second) OVER (ORDER BY second) AS silent_seconds
FROM {sql.REQUESTS} QUALIFY silent_seconds > 1800"""
