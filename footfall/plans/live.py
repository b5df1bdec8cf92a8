"""Stateful streaming jobs, replayed over the recorded feed."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql
from footfall.plans.data_set import SITE, DataSet
from footfall.storage.scratch import create_scratch_dir
from footfall.streaming.event_time import (
    StreamingSessions,
    MinuteTraffic,
    RateAlerts,
    SearchFollowups,
)
from footfall.streaming.floods import FloodBans, SurgeSuspects
from footfall.streaming.ingest import (
    FeedHealth,
    RequestIngest,
    ingest_raw_lines,
    read_raw_lines,
)
from footfall.streaming.job import FeedJob
from footfall.streaming.running_totals import (
    DailyLeaderboard,
    NewVisitors,
    RunningPageViews,
)
from footfall.streaming.screening import VerdictScreening

LIVE_TOPICS = "weblog,weblog_mobile"

_FEED_REQUESTS = f"""(
    SELECT *, {sql.ARRIVED_AT} BETWEEN requested_at AND requested_at + INTERVAL 600 SECOND AS timely
    FROM {sql.requests(sql.MESSAGES)})"""
_TIMELY_REQUESTS = f"(FROM {_FEED_REQUESTS} WHERE timely AND client IS NOT NULL)"


def _replay(job: FeedJob, sf_dir: str) -> DataFrame:
    job.catch_up(DataSet(job.spark, sf_dir).feed())
    return job.result()


def kafka_line_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the two live topics from their earliest offsets and return the stored raw lines."""
    scratch_dir = create_scratch_dir(spark)
    ingest_raw_lines(
        DataSet(spark, sf_dir).feed(LIVE_TOPICS), scratch_dir
    ).awaitTermination()
    return read_raw_lines(spark, scratch_dir)


KAFKA_LINE_SOURCE_SQL = """
SELECT topic, partition_no, msg_offset, line FROM log_messages
WHERE topic IN ('weblog', 'weblog_mobile') AND line IS NOT NULL"""


def stream_request_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the feed into typed requests and store them exactly once, quarantining other messages."""
    return _replay(RequestIngest(spark, create_scratch_dir(spark)), sf_dir)


_WITHOUT_FINAL_RETURN = (
    rf"(SELECT * REPLACE (regexp_replace(line, '\r$', '') AS line) FROM {sql.MESSAGES})"
)
STREAM_REQUEST_INGEST_SQL = f"""
SELECT topic, partition_no, msg_offset, requested_at, method, path, client, agent, referrer, host,
       status, bytes_sent, bytes_received, millis
FROM {sql.requests(_WITHOUT_FINAL_RETURN)}"""


def stream_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicates, skipped offsets, invalid messages and ingestion lag per topic partition and minute."""
    return _replay(FeedHealth(spark, create_scratch_dir(spark)), sf_dir)


STREAM_FEED_HEALTH_SQL = f"""
SELECT topic, partition_no, date_trunc('minute', {sql.ARRIVED_AT}) AS minute_start,
       count(DISTINCT msg_offset) AS messages, count(*) - messages AS repeats,
       max(msg_offset) - min(msg_offset) + 1 - messages AS skipped_offsets,
       count(DISTINCT msg_offset) FILTER (second IS NULL) AS non_requests,
       max(floor(epoch(arrived_at))::BIGINT - second) AS max_lag_seconds
FROM log_messages
LEFT JOIN (SELECT topic, partition_no, msg_offset, second FROM {_FEED_REQUESTS})
    USING (topic, partition_no, msg_offset)
GROUP BY topic, partition_no, minute_start"""


def stream_running_pv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored running total of page views per client address."""
    return _replay(RunningPageViews(spark, create_scratch_dir(spark)), sf_dir)


STREAM_RUNNING_PV_SQL = f"""
SELECT {sql.IP} AS ip, count(*) AS num,
       min({sql.ARRIVED_AT}) AS first_arrived_at, max({sql.ARRIVED_AT}) AS last_arrived_at
FROM {sql.MESSAGES} WHERE line IS NOT NULL GROUP BY ALL"""


def stream_daily_top_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored leaderboard of the top 50 articles per day."""
    return _replay(DailyLeaderboard(spark, create_scratch_dir(spark), SITE), sf_dir)


STREAM_DAILY_TOP_ARTICLES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY day ORDER BY num DESC, url) AS rank_no
FROM (SELECT day, {sql.ARTICLE_URL} AS url, count(*) AS num
      FROM {_FEED_REQUESTS} WHERE url IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 50"""


def stream_new_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct IPs in the feed that are absent from the archive, with their locations."""
    dataset = DataSet(spark, sf_dir)
    return _replay(
        NewVisitors(
            spark, create_scratch_dir(spark), dataset.lines(), dataset.range_index()
        ),
        sf_dir,
    )


STREAM_NEW_VISITORS_SQL = f"""
SELECT ip, min({sql.ARRIVED_AT}) AS first_arrived_at, location
FROM {sql.with_location("log_messages")} ANTI JOIN (SELECT {sql.IP} AS ip FROM access_log) USING (ip)
WHERE ip IS NOT NULL GROUP BY ALL"""


def stream_event_time_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests, visitors and errors per event-time minute.

    Late and future-dated events are counted separately.
    """
    return _replay(MinuteTraffic(spark, create_scratch_dir(spark)), sf_dir)


STREAM_EVENT_TIME_TRAFFIC_SQL = f"""
SELECT date_trunc('minute', requested_at) AS minute_start, count(*) FILTER (timely) AS num,
       count(DISTINCT client) FILTER (timely) AS visitors,
       count(*) FILTER (timely AND status > 0) AS errors, count(*) FILTER (NOT timely) AS untimely_num
FROM {_FEED_REQUESTS} GROUP BY ALL"""


def stream_rate_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert when a client makes 20 or more requests in a one-minute sliding window."""
    return _replay(RateAlerts(spark, create_scratch_dir(spark)), sf_dir)


STREAM_RATE_ALERTS_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, requested_at) - to_seconds(back) AS window_start, client,
       count(*) AS num
FROM (SELECT client, requested_at, unnest(range(0, 60, 10)) AS back FROM {_TIMELY_REQUESTS})
GROUP BY ALL HAVING num >= 20"""


def stream_visit_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the feed, handling out-of-order events."""
    return _replay(StreamingSessions(spark, create_scratch_dir(spark)), sf_dir)


STREAM_VISIT_SESSIONS_SQL = f"""
SELECT client, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS num,
       count(*) FILTER (is_page) AS page_views
FROM {sql.sessionize(_TIMELY_REQUESTS, "second")} GROUP BY client, visit_no"""


def stream_search_followups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each search in the feed to the first thread the same visitor opens within five minutes."""
    return _replay(SearchFollowups(spark, create_scratch_dir(spark)), sf_dir)


STREAM_SEARCH_FOLLOWUPS_SQL = f"""
WITH r AS (FROM {_TIMELY_REQUESTS})
SELECT s.topic, s.partition_no, s.msg_offset, s.client, opened.thread_id,
       opened.second - s.second AS delay_seconds
FROM (FROM r WHERE path = '/search.php') s
LEFT JOIN (FROM r WHERE thread_id IS NOT NULL) opened
  ON opened.client = s.client AND opened.second BETWEEN s.second + 1 AND s.second + 300
QUALIFY row_number() OVER (
    PARTITION BY s.topic, s.partition_no, s.msg_offset ORDER BY opened.second, opened.thread_id) = 1"""


def stream_ip_bans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate five-minute IP bans for request flooding and count the log lines each ban would block."""
    return _replay(FloodBans(spark, create_scratch_dir(spark)), sf_dir)


STREAM_IP_BANS_SQL = f"""
WITH RECURSIVE ticks AS (
    SELECT {sql.IP} AS ip, floor(epoch(arrived_at) / 10)::BIGINT * 10 AS tick, count(*) AS num
    FROM {sql.MESSAGES} WHERE ip IS NOT NULL GROUP BY ALL),
bans AS (
    SELECT ip, min(tick) + 10 AS since, arg_min(num, tick) AS trigger_num
    FROM ticks WHERE num >= 10 GROUP BY ip
    UNION ALL
    SELECT ip, min(tick) + 10, arg_min(num, tick)
    FROM bans JOIN ticks USING (ip) WHERE num >= 10 AND tick >= since + 300 GROUP BY ip)
SELECT ip, make_timestamp(since * 1000000) AS banned_at, trigger_num,
       coalesce(sum(num) FILTER (tick BETWEEN since AND since + 299), 0)::BIGINT AS blocked_num
FROM bans JOIN ticks USING (ip) GROUP BY ALL"""


def stream_verdict_screening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag each message as allowed or blocked using the moderator verdict for its IP as of arrival time."""
    job = VerdictScreening(
        spark,
        create_scratch_dir(spark),
        lambda: DataSet(spark, sf_dir).table("ip_verdicts"),
    )
    return _replay(job, sf_dir).drop("line")


STREAM_VERDICT_SCREENING_SQL = f"""
SELECT topic, partition_no, msg_offset, m.ip, verdict_id, coalesce(abusive, false) AS blocked
FROM (SELECT *, {sql.IP} AS ip FROM {sql.MESSAGES} WHERE line IS NOT NULL) m
LEFT JOIN (FROM ip_verdicts WHERE abusive IS NOT NULL) v ON v.ip = m.ip AND reviewed_at <= arrived_at
QUALIFY row_number() OVER (
    PARTITION BY topic, partition_no, msg_offset ORDER BY reviewed_at DESC, verdict_id DESC) = 1"""


def stream_surge_suspects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 IPs in each 10-second interval with over three times the recent average traffic."""
    return _replay(SurgeSuspects(spark, create_scratch_dir(spark)), sf_dir)


STREAM_SURGE_SUSPECTS_SQL = f"""
WITH counts AS (
    SELECT time_bucket(INTERVAL 10 SECOND, {sql.ARRIVED_AT}) AS batch_start, {sql.IP} AS ip, count(*) AS num
    FROM {sql.MESSAGES} WHERE ip IS NOT NULL GROUP BY ALL),
surges AS (
    FROM (SELECT batch_start, sum(num)::BIGINT AS batch_num FROM counts GROUP BY ALL)
    WINDOW earlier AS (ORDER BY epoch(batch_start) RANGE BETWEEN 300 PRECEDING AND 10 PRECEDING)
    QUALIFY batch_num * count(*) OVER earlier > 3 * sum(batch_num) OVER earlier)
SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY num DESC, ip) AS rank_no
FROM counts JOIN surges USING (batch_start) QUALIFY rank_no <= 10"""
