"""Standard reports computed over 10-second intervals of the live feed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.batch_reports import store_reports
from footfall.jobs.stream_reports import run_stream_reports
from footfall.plans import report_sql, sql
from footfall.plans.data_set import DataSet
from footfall.reports.catalog import (
    CONTENT_REPORTS,
    REPORTS,
    VISITOR_REPORTS,
    StorageLayout,
    resolve_reports,
)
from footfall.sources.tables import stream_table
from footfall.storage.scratch import create_scratch_dir
from footfall.storage.stores import Store
from footfall.streaming.interval_reports import read_intervals, read_items


def _replay(
    spark: SparkSession,
    sf_dir: str,
    names: Sequence[str],
    layout: StorageLayout,
    feed: DataFrame | None = None,
) -> Store:
    """Run the named reports on ``feed`` (the recorded feed by default) and return the new output store."""
    dataset = DataSet(spark, sf_dir)
    feed = dataset.feed() if feed is None else feed
    setup = dataset.report_setup(names, layout)
    run_stream_reports(spark, feed, setup, create_scratch_dir(spark), once=True)
    return setup.store


def _replay_report(
    spark: SparkSession, sf_dir: str, name: str, feed: DataFrame | None = None
) -> DataFrame:
    store = _replay(spark, sf_dir, [name], StorageLayout.TYPED, feed)
    return read_intervals(spark, store, REPORTS[name], StorageLayout.TYPED).drop(
        "writer"
    )


def _replay_suite(spark: SparkSession, sf_dir: str, names: Sequence[str]) -> DataFrame:
    return read_items(
        spark,
        _replay(spark, sf_dir, names, StorageLayout.STRINGS),
        resolve_reports(names),
    ).drop("writer")


def _with_batch_start(table: str) -> str:
    batch_start = f"time_bucket(INTERVAL 10 SECOND, {sql.ARRIVED_AT})"
    return f"(SELECT {batch_start} AS batch_start, line FROM {table} WHERE line IS NOT NULL)"


_FEED = _with_batch_start("log_messages")


def stream_report_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fan out one feed to three string-typed collections: views per IP, direct visits and top IPs."""
    return _replay_suite(spark, sf_dir, VISITOR_REPORTS).drop("rate")


STREAM_REPORT_SUITE_SQL = report_sql.visitor_items(_FEED)


def stream_content_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fan out one feed to five string-typed collections: locations, articles, boards, search and navigation."""
    return _replay_suite(spark, sf_dir, CONTENT_REPORTS)


STREAM_CONTENT_SUITE_SQL = report_sql.content_items(_FEED)


def shared_report_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the search and navigation collections after a batch job and two restarted streams write to them."""
    dataset = DataSet(spark, sf_dir)
    scratch_dir = create_scratch_dir(spark)
    setup = dataset.report_setup(["search_usage", "nav_usage"], StorageLayout.STRINGS)

    def run_topic_stream(topic: str) -> None:
        feed = dataset.feed(topic, group=f"reports-{topic}")
        run_stream_reports(
            spark,
            feed,
            replace(setup, writer=topic),
            f"{scratch_dir}/{topic}",
            once=True,
        )

    run_topic_stream("weblog")
    store_reports(
        dataset.lines(),
        setup.names,
        setup.load_context(spark),
        setup.store.as_writer("archive"),
    )
    for topic in ("weblog_mobile", "weblog", "weblog_mobile"):
        run_topic_stream(topic)
    items_df = read_items(spark, setup.store, resolve_reports(setup.names))
    return items_df.select("collection", "writer", "batch_start", "item", "num")


SHARED_REPORT_STORE_SQL = f"""
WITH lines AS (
    SELECT topic AS writer, time_bucket(INTERVAL 10 SECOND, {sql.ARRIVED_AT}) AS batch_start, line
    FROM log_messages WHERE topic IN ('weblog', 'weblog_mobile')
    UNION ALL SELECT 'archive', NULL, line FROM access_log)
SELECT *, count(*) AS num
FROM (SELECT 'search_use_num_5' AS collection, writer, batch_start, {sql.SEARCH_LABEL} AS item FROM lines
      UNION ALL SELECT 'navi_6', writer, batch_start, {sql.NAV_LABEL} FROM lines)
WHERE item IS NOT NULL GROUP BY ALL"""


def stream_pv_by_ip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count log lines per client IP in each interval."""
    return _replay_report(spark, sf_dir, "pv_by_ip")


STREAM_PV_BY_IP_SQL = report_sql.pv_by_ip(_FEED)


def stream_location_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each IP range's share of log lines in each interval."""
    return _replay_report(spark, sf_dir, "location_share")


STREAM_LOCATION_SHARE_SQL = report_sql.location_share(_FEED)


def stream_top_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 most visited article URLs in each interval."""
    return _replay_report(spark, sf_dir, "top_articles")


STREAM_TOP_ARTICLES_SQL = report_sql.top_articles(_FEED)


def stream_board_pv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count page views per board in each interval, ranked in ascending order."""
    return _replay_report(spark, sf_dir, "board_pv")


STREAM_BOARD_PV_SQL = report_sql.board_pv(_FEED)


def stream_search_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count blog and forum searches in each interval."""
    return _replay_report(spark, sf_dir, "search_usage")


STREAM_SEARCH_USAGE_SQL = report_sql.search_usage(_FEED)


def stream_nav_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hits on the five navigation entries in each interval."""
    return _replay_report(spark, sf_dir, "nav_usage")


STREAM_NAV_USAGE_SQL = report_sql.nav_usage(_FEED)


def stream_direct_vs_indirect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count log lines from direct and referral traffic in each interval."""
    return _replay_report(spark, sf_dir, "direct_vs_indirect")


STREAM_DIRECT_VS_INDIRECT_SQL = report_sql.direct_vs_indirect(_FEED)


def stream_suspicious_ips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 most active client IPs in each interval."""
    return _replay_report(spark, sf_dir, "suspicious_ips")


STREAM_SUSPICIOUS_IPS_SQL = report_sql.suspicious_ips(_FEED)


def stream_urls_by_ip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect a sorted list of URLs per client IP in each interval."""
    return _replay_report(spark, sf_dir, "url_lists_by_ip")


STREAM_URLS_BY_IP_SQL = f"""
SELECT batch_start, ip, list(url ORDER BY url NULLS FIRST) AS urls
FROM (SELECT batch_start, {sql.IP} AS ip, {sql.URL} AS url FROM {_FEED})
GROUP BY ALL"""


def stream_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences per token in each interval of the free-text stream."""
    return _replay_report(
        spark, sf_dir, "word_count", stream_table(spark, sf_dir, "socket_lines")
    )


STREAM_WORD_COUNT_SQL = report_sql.word_count(_with_batch_start("socket_lines"))
