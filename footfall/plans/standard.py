"""Query plans for the standard reports over the full log archive."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.concurrency import run_concurrently
from footfall.jobs.batch_reports import run_batch_reports, store_reports
from footfall.plans import report_sql, sql
from footfall.plans.data_set import SITE, DataSet
from footfall.reports.catalog import (
    CONTENT_REPORTS,
    REPORTS,
    VISITOR_REPORTS,
    StorageLayout,
    ReportContext,
    resolve_reports,
    compute_reports,
)
from footfall.storage.scratch import create_scratch_dir
from footfall.storage.stores import FileStore


def _run_from_files(
    spark: SparkSession, sf_dir: str, names: Sequence[str], layout: StorageLayout
) -> list[DataFrame]:
    """Run the batch job on the dataset's raw files and read each report's collection back."""
    dataset = DataSet(spark, sf_dir)
    log_path, setup = run_concurrently(
        spark,
        lambda: dataset.as_text_files("access_log"),
        lambda: dataset.report_setup(names, layout),
    )
    run_batch_reports(spark, [log_path], setup)
    return [
        setup.store.read(spark, report.collection, report.schema(layout))
        for report in resolve_reports(names)
    ]


def _compute_report(lines: DataFrame, name: str) -> DataFrame:
    return compute_reports(lines, [name], ReportContext(SITE))[name]


def _single_batch_sql(
    build_query: Callable[[str], str], table: str = "access_log"
) -> str:
    return f"SELECT * EXCLUDE (batch_start) FROM ({build_query(f'(SELECT 0 AS batch_start, line FROM {table})')})"


def batch_report_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five content reports, from text files to collections of strings, in one scan of the log."""
    stored_reports = _run_from_files(
        spark, sf_dir, CONTENT_REPORTS, StorageLayout.STRINGS
    )
    items = [
        REPORTS[name].as_items(df) for name, df in zip(CONTENT_REPORTS, stored_reports)
    ]
    return reduce(DataFrame.union, items)


BATCH_REPORT_SUITE_SQL = _single_batch_sql(report_sql.content_items)


def location_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and store each IP range's share of all log lines from the log and range files."""
    return _run_from_files(spark, sf_dir, ["location_share"], StorageLayout.TYPED)[0]


LOCATION_SHARE_SQL = _single_batch_sql(report_sql.location_share)


def top_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and store the 50 most visited article URLs from the log files."""
    return _run_from_files(spark, sf_dir, ["top_articles"], StorageLayout.TYPED)[0]


TOP_ARTICLES_SQL = _single_batch_sql(report_sql.top_articles)


def board_pv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and store page views per board, in ascending order, from the log and board files."""
    return _run_from_files(spark, sf_dir, ["board_pv"], StorageLayout.TYPED)[0]


BOARD_PV_SQL = _single_batch_sql(report_sql.board_pv)


def search_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and store blog and forum search counts from the log files."""
    return _run_from_files(spark, sf_dir, ["search_usage"], StorageLayout.TYPED)[0]


SEARCH_USAGE_SQL = _single_batch_sql(report_sql.search_usage)


def nav_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and store usage counts for the five navigation entries from the log files."""
    return _run_from_files(spark, sf_dir, ["nav_usage"], StorageLayout.TYPED)[0]


NAV_USAGE_SQL = _single_batch_sql(report_sql.nav_usage)


def pv_by_ip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines per client address."""
    return _compute_report(DataSet(spark, sf_dir).lines(), "pv_by_ip")


PV_BY_IP_SQL = _single_batch_sql(report_sql.pv_by_ip)


def direct_vs_indirect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count log lines for direct and referral traffic."""
    return _compute_report(DataSet(spark, sf_dir).lines(), "direct_vs_indirect")


DIRECT_VS_INDIRECT_SQL = _single_batch_sql(report_sql.direct_vs_indirect)


def suspicious_ips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 client IPs by log line count."""
    return _compute_report(DataSet(spark, sf_dir).lines(), "suspicious_ips")


SUSPICIOUS_IPS_SQL = _single_batch_sql(report_sql.suspicious_ips)


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences of each space-separated token in the free-text lines."""
    return _compute_report(DataSet(spark, sf_dir).table("socket_lines"), "word_count")


WORD_COUNT_SQL = _single_batch_sql(report_sql.word_count, "socket_lines")


def urls_by_ip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect all URLs per IP, sorted and split into chunks of 1,000 to bound the row size."""
    return _compute_report(DataSet(spark, sf_dir).lines(), "urls_by_ip")


URLS_BY_IP_SQL = f"""
SELECT ip, chunk_no, list(url ORDER BY url NULLS FIRST) AS urls
FROM (SELECT *, (row_number() OVER (PARTITION BY ip ORDER BY url NULLS FIRST) - 1) // 1000 AS chunk_no
      FROM (SELECT {sql.IP} AS ip, {sql.URL} AS url FROM access_log))
GROUP BY ALL"""


def report_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the page-view report twice and return the collection, which then holds every row twice."""
    report = REPORTS["pv_by_ip"]
    store = FileStore(create_scratch_dir(spark))
    for _ in range(2):
        store_reports(
            DataSet(spark, sf_dir).lines(), [report.name], ReportContext(SITE), store
        )
    return store.read(spark, report.collection, report.schema(StorageLayout.STRINGS))


REPORT_SINK_SQL = f"""
WITH report AS (SELECT coalesce(ip, '') AS ip, num::VARCHAR AS num FROM ({PV_BY_IP_SQL}))
FROM report UNION ALL FROM report"""


def report_as_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three live visitor reports backfilled from the archive, as their two stored strings."""
    reports = compute_reports(
        DataSet(spark, sf_dir).lines(), VISITOR_REPORTS, ReportContext(SITE)
    )
    string_reports = [
        df.select(
            F.lit(REPORTS[name].collection),
            *REPORTS[name].stored_columns(StorageLayout.STRINGS),
        )
        for name, df in reports.items()
    ]
    return reduce(DataFrame.union, string_reports).toDF(
        "collection", "first_text", "second_text"
    )


REPORT_AS_STRINGS_SQL = f"""
SELECT collection,
       IF(collection = 'danger_IP_8', num::VARCHAR, item) AS first_text,
       IF(collection = 'danger_IP_8', item, num::VARCHAR) AS second_text
FROM ({_single_batch_sql(report_sql.visitor_items)})"""
