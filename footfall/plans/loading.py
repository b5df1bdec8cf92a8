"""Queries that read, parse and enrich raw inputs and maintain the derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.fields import extract_board_id, extract_ip, ip_to_long
from footfall.functions.rules import NAVIGATION_PAGES, SEARCH_PAGES, build_page_rules
from footfall.jobs.address_locations import AddressLocations
from footfall.jobs.article_totals import ArticleTotals
from footfall.jobs.hourly_rollup import HourlyRollup
from footfall.jobs.request_table import RequestTable
from footfall.jobs.side_tables import import_ranges
from footfall.operators.boards import parse_boards
from footfall.operators.lines import classify, compute_and_drop_nulls, with_line_fields
from footfall.plans import sql
from footfall.plans.data_set import SITE, DataSet
from footfall.plans.intervals import STREAM_REPORT_SUITE_SQL
from footfall.reports.catalog import ReportContext
from footfall.sources.files import read_log_files
from footfall.storage.scratch import create_scratch_dir
from footfall.storage.stores import FileStore
from footfall.streaming.interval_reports import IntervalReports


def log_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archive to text files and read it back as one row per line with its file name."""
    return read_log_files(
        spark, DataSet(spark, sf_dir).as_text_files("access_log")
    ).drop("line_id")


LOG_SCAN_SQL = "SELECT file_name, line FROM access_log"


def ip_range_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each IP range line's validation status, storing accepted and rejected lines separately."""
    lines_df = DataSet(spark, sf_dir).table("ip_range_lines")
    return import_ranges(lines_df, FileStore(create_scratch_dir(spark))).drop("line")


IP_RANGE_LOAD_SQL = f"FROM {sql.validated_ranges()}"


def board_dim_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the JSON Lines board file into one row per board ID."""
    return parse_boards(DataSet(spark, sf_dir).table("board_lines"))


BOARD_DIM_LOAD_SQL = f"FROM {sql.BOARDS}"


def log_field_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the IP, numeric IP, first URL, article URL and board ID from each log line."""
    parsed_df = with_line_fields(DataSet(spark, sf_dir).lines(), SITE).withColumn(
        "ip_num", ip_to_long("ip")
    )
    return parsed_df.select("line_id", "ip", "ip_num", "url", "article_url", "board_id")


LOG_FIELD_EXTRACT_SQL = f"""
SELECT line_id, {sql.IP} AS ip, {sql.ip_to_number("ip")} AS ip_num, {sql.URL} AS url,
       {sql.ARTICLE_URL} AS article_url, {sql.BOARD_ID} AS board_id
FROM access_log"""


def rule_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each log line a search label and a navigation label using ordered rules."""
    labeled_df = classify(
        DataSet(spark, sf_dir).lines(),
        build_page_rules(SITE, SEARCH_PAGES),
        "search_label",
    )
    labeled_df = classify(
        labeled_df, build_page_rules(SITE, NAVIGATION_PAGES), "nav_label"
    )
    return labeled_df.select("line_id", "search_label", "nav_label")


RULE_CLASSIFY_SQL = f"""
SELECT line_id, {sql.SEARCH_LABEL} AS search_label, {sql.NAV_LABEL} AS nav_label FROM access_log"""


def ip_range_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each log line with the IP range and location matching its client IP."""
    dataset = DataSet(spark, sf_dir)
    geolocated_df = dataset.range_index().locate(
        dataset.lines().select("line_id", extract_ip("line").alias("ip"))
    )
    return geolocated_df.select(
        "line_id", "ip", "ip_status", "start_num", "end_num", "location"
    )


IP_RANGE_JOIN_SQL = f"""
SELECT line_id, ip, ip_status, start_num, end_num, location FROM {sql.with_location("access_log")}"""


def board_lookup_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join log lines to the board dimension on board ID."""
    dataset = DataSet(spark, sf_dir)
    board_ids_df = compute_and_drop_nulls(
        dataset.lines(), board_id=extract_board_id("line")
    ).select("line_id", "board_id")
    return dataset.board_index().attach(board_ids_df).drop("board_id")


BOARD_LOOKUP_JOIN_SQL = f"""
SELECT line_id, id, name, rank FROM access_log JOIN {sql.BOARDS} ON id = {sql.BOARD_ID}"""


def request_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load archived requests into a typed table partitioned by day, quarantining all other lines."""
    table = RequestTable(spark, create_scratch_dir(spark))
    table.load(DataSet(spark, sf_dir).lines())
    return table.requests.read().drop("file_name", "file_no")


REQUEST_TABLE_LOAD_SQL = f"""
SELECT line_id, requested_at, day, method, path, client, agent, referrer, host,
       status, bytes_sent, bytes_received, millis
FROM {sql.REQUESTS}"""


def incremental_article_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all-time views per article incrementally.

    Historical files are loaded first, then the latest file is loaded twice to exercise idempotency.
    """
    lines_df = DataSet(spark, sf_dir).lines()
    is_latest_file = (
        F.col("file_name") == lines_df.select(F.max("file_name")).first()[0]
    )
    totals = ArticleTotals(spark, create_scratch_dir(spark), SITE)
    for batch_filter in (~is_latest_file, is_latest_file, is_latest_file):
        totals.load(lines_df.filter(batch_filter))
    return totals.read()


INCREMENTAL_ARTICLE_TOTALS_SQL = f"""
SELECT {sql.ARTICLE_URL} AS url, count(*) AS num, count(DISTINCT file_name) AS files,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM access_log WHERE url IS NOT NULL GROUP BY ALL"""


def ip_location_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each visitor IP's stored location before and after applying the next IP range release."""
    dataset = DataSet(spark, sf_dir)
    locations = AddressLocations(spark, create_scratch_dir(spark))
    locations.create(dataset.lines(), 1, dataset.table("ip_range_lines"))
    locations.apply_release(2, dataset.table("ip_range_next_lines"))
    return locations.read()


IP_LOCATION_REFRESH_SQL = f"""
SELECT ip, num, old_location, new_location,
       CASE WHEN old_location IS NOT DISTINCT FROM new_location THEN 'same'
            WHEN old_location IS NULL THEN 'gained'
            WHEN new_location IS NULL THEN 'lost' ELSE 'moved' END AS outcome
FROM (SELECT ip, location AS old_location, count(*) AS num
      FROM {sql.with_location("access_log")} GROUP BY ALL)
JOIN (SELECT DISTINCT ip, location AS new_location
      FROM {sql.with_location("access_log", "ip_range_next_lines")}) USING (ip)"""


def stored_report_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up two 10-second reports, whose counts are stored as strings, into hourly totals."""
    report_names = ["pv_by_ip", "direct_vs_indirect"]
    scratch_dir = create_scratch_dir(spark)
    store = FileStore(f"{scratch_dir}/reports")
    job = IntervalReports(spark, scratch_dir, report_names, ReportContext(SITE), store)
    job.catch_up(DataSet(spark, sf_dir).feed())
    rollup = HourlyRollup(spark, scratch_dir)
    rollup.run(store, report_names)
    return rollup.read()


STORED_REPORT_ROLLUP_SQL = f"""
SELECT date_trunc('hour', batch_start) AS hour_start, collection, item,
       sum(num)::BIGINT AS num, count(*) AS batches, max(num) AS peak_num
FROM ({STREAM_REPORT_SUITE_SQL}) WHERE collection != 'danger_IP_8' GROUP BY ALL"""
