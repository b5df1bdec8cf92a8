"""Test that streaming jobs give the same result regardless of delivery order, restarts and retries."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.jobs.batch_reports import store_reports
from footfall.plans import intervals, live
from footfall.plans.data_set import SITE, DataSet
from footfall.reports.catalog import (
    CONTENT_REPORTS,
    VISITOR_REPORTS,
    ReportContext,
    resolve_reports,
)
from footfall.sources.feeds import Subscription
from footfall.sources.tables import SCHEMAS
from footfall.storage.stores import FileStore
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
from footfall.streaming.interval_reports import IntervalReports, read_items
from footfall.streaming.running_totals import (
    DailyLeaderboard,
    NewVisitors,
    RunningPageViews,
)
from footfall.streaming.screening import VerdictScreening
from tests.awkward import make_edge_case_messages
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    at,
    list_data_files,
    run_duckdb_query,
    create_dataframe,
    log,
    make_message,
    make_request_line,
    collect_rows,
    thread,
)


def create_interval_reports(spark, folder, report_names, context):
    store = FileStore(f"{folder}/store")
    return IntervalReports(spark, folder, report_names, context, store)


def make_job_factory(job_class):
    return lambda spark, folder, data: job_class(spark, folder)


JOBS = {
    "visitor reports": (
        lambda spark, folder, data: create_interval_reports(
            spark, folder, VISITOR_REPORTS, ReportContext(SITE)
        ),
        intervals.STREAM_REPORT_SUITE_SQL,
    ),
    "content reports": (
        lambda spark, folder, data: create_interval_reports(
            spark,
            folder,
            CONTENT_REPORTS,
            ReportContext(SITE, data.range_index(), data.board_index()),
        ),
        intervals.STREAM_CONTENT_SUITE_SQL,
    ),
    "leaderboard": (
        lambda spark, folder, data: DailyLeaderboard(spark, folder, SITE),
        live.STREAM_DAILY_TOP_ARTICLES_SQL,
    ),
    "new visitors": (
        lambda spark, folder, data: NewVisitors(
            spark, folder, data.lines(), data.range_index()
        ),
        live.STREAM_NEW_VISITORS_SQL,
    ),
    "screening": (
        lambda spark, folder, data: VerdictScreening(
            spark, folder, lambda: data.table("ip_verdicts")
        ),
        live.STREAM_VERDICT_SCREENING_SQL,
    ),
    "ingest": (make_job_factory(RequestIngest), live.STREAM_REQUEST_INGEST_SQL),
    "feed health": (make_job_factory(FeedHealth), live.STREAM_FEED_HEALTH_SQL),
    "page views": (make_job_factory(RunningPageViews), live.STREAM_RUNNING_PV_SQL),
    "minute traffic": (
        make_job_factory(MinuteTraffic),
        live.STREAM_EVENT_TIME_TRAFFIC_SQL,
    ),
    "rate alerts": (make_job_factory(RateAlerts), live.STREAM_RATE_ALERTS_SQL),
    "visits": (make_job_factory(StreamingSessions), live.STREAM_VISIT_SESSIONS_SQL),
    "search followups": (
        make_job_factory(SearchFollowups),
        live.STREAM_SEARCH_FOLLOWUPS_SQL,
    ),
    "bans": (make_job_factory(FloodBans), live.STREAM_IP_BANS_SQL),
    "surges": (make_job_factory(SurgeSuspects), live.STREAM_SURGE_SUSPECTS_SQL),
}


class FakeBroker:
    """A file-backed message feed that adds one Parquet file per delivery."""

    def __init__(self, spark, folder):
        self._files = folder / "log_messages.parquet"
        self._files.mkdir()
        self.feed = Subscription(f"recorded:{folder}", batch_limit=1).read(spark)

    def deliver(self, messages):
        staging_path = self._files / f".{len(list(self._files.iterdir()))}.parquet"
        pq.write_table(
            create_arrow_table(SCHEMAS["log_messages"], messages), staging_path
        )
        staging_path.rename(self._files / staging_path.name[1:])


def crash_before_commit(job, feed):
    """Fail the job after the next micro-batch has written its output but before it is committed."""
    original_process = job.process

    def process_then_fail(batch_df, epoch):
        original_process(batch_df, epoch)
        raise OSError("the cluster went away")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="went away"):
        job.catch_up(feed)
    job.process = original_process


def rough_ride(spark, folder, data, name, order):
    """Return a job's result after three deliveries, with a restart for each and one retried batch."""
    make_job, _ = JOBS[name]
    messages = sorted(make_edge_case_messages(), key=lambda row: row[3])
    if order == "shuffled":
        random.Random(8).shuffle(messages)
    broker = FakeBroker(spark, folder)
    job = make_job(spark, f"{folder}/job", data)
    broker.deliver(messages[:250])
    job.catch_up(broker.feed)
    broker.deliver(messages[250:700])
    crash_before_commit(job, broker.feed)
    broker.deliver(messages[700:])
    job = make_job(spark, f"{folder}/job", data)
    job.catch_up(broker.feed)
    return job.result()


@pytest.fixture(scope="module")
def rides(request, spark, awkward_data, tmp_path_factory):
    """Run the selected recovery scenarios concurrently, since a single one leaves most cores idle."""
    items = [item for item in request.session.items if "rides" in item.fixturenames]
    cases = [
        (item.callspec.params["name"], item.callspec.params["order"]) for item in items
    ]
    data = DataSet(spark, awkward_data)
    with ThreadPoolExecutor(max_workers=4) as pool:
        case_dirs = {case: tmp_path_factory.mktemp("ride") for case in cases}
        return {
            case: pool.submit(rough_ride, spark, case_dirs[case], data, *case)
            for case in cases
        }


@pytest.mark.parametrize("order", ["by arrival", "shuffled"])
@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_delivery_order_restarts_and_retries(
    rides, awkward_data, name, order
):
    columns, expected = run_duckdb_query(awkward_data, JOBS[name][1])
    assert expected
    assert_rows_equal(rides[name, order].result().select(columns), expected)


def process_batches(job, *batches):
    """Process batches of ``(arrival_second, line)`` pairs, each as a new message, and return the job."""
    for epoch, batch in enumerate(batches):
        messages = [
            make_message(epoch * 1000 + n, *arrival) for n, arrival in enumerate(batch)
        ]
        job.process(
            create_dataframe(job.spark, SCHEMAS["log_messages"], messages), epoch
        )
    return job


def test_late_request_merges_two_sessions(spark, tmp_path):
    batches = [
        [(second, make_request_line(second))] for second in (0, 3600, 5401, 1800)
    ]
    sessions_df = process_batches(
        StreamingSessions(spark, str(tmp_path)), *batches
    ).result()
    assert_rows_equal(
        sessions_df,
        [("10.0.0.1", at(0), at(3600), 3, 3), ("10.0.0.1", at(5401), at(5401), 1, 1)],
    )


def test_late_flood_shifts_subsequent_bans(spark, tmp_path):
    def make_flood(second):
        return [(second, "1.1.1.1")] * 10

    job = process_batches(
        FloodBans(spark, str(tmp_path)),
        make_flood(300) + make_flood(310) + make_flood(610),
        make_flood(9),
    )
    assert_rows_equal(
        job.result(), [("1.1.1.1", at(10), 10, 10), ("1.1.1.1", at(320), 10, 10)]
    )


def test_thread_view_matches_searches_in_preceding_five_minutes(spark, tmp_path):
    searches = [
        (second, make_request_line(second, path="/search.php"))
        for second in (99, 100, 399, 400)
    ]
    thread_views = [
        (400, make_request_line(400, path=thread(thread_id))) for thread_id in (8, 7)
    ]
    followups_df = process_batches(
        SearchFollowups(spark, str(tmp_path)), searches, thread_views
    ).result()
    assert_rows_equal(
        followups_df.select("msg_offset", "thread_id", "delay_seconds"),
        [(0, None, None), (1, 7, 300), (2, 7, 1), (3, None, None)],
    )


def test_routes_late_and_future_dated_requests_to_side_output(spark, tmp_path):
    arrivals = [(delay, make_request_line()) for delay in (-0.001, 0, 600, 600.001)]
    job = process_batches(MinuteTraffic(spark, str(tmp_path)), arrivals)
    assert_rows_equal(job.result(), [(at(0), 2, 1, 0, 2)])
    assert_rows_equal(
        job.untimely().select("msg_offset", "line"),
        [(0, make_request_line()), (3, make_request_line())],
    )


def test_every_message_is_stored_or_quarantined(spark, tmp_path):
    job = process_batches(
        RequestIngest(spark, str(tmp_path)),
        [(0, make_request_line() + "\r"), (0, None), (0, "cut")],
    )
    assert_rows_equal(job.result().select("msg_offset", "millis"), [(0, 5)])
    assert_rows_equal(
        job.quarantined().select("msg_offset", "reason"),
        [(1, "no_value"), (2, "field_count")],
    )
    assert (tmp_path / "requests" / "day=2024-03-11").is_dir()
    assert "line" not in spark.read.parquet(f"{tmp_path}/deliveries").columns


def test_micro_batch_does_not_rewrite_completed_intervals(spark, tmp_path):
    job = IntervalReports(
        spark,
        str(tmp_path),
        ["pv_by_ip"],
        ReportContext(SITE),
        FileStore(str(tmp_path)),
    )
    process_batches(job, [(0, "")])
    initial_files = list_data_files(tmp_path / "pv_1")
    job.process(
        create_dataframe(spark, SCHEMAS["log_messages"], [make_message(1, 10, "")]), 1
    )
    assert initial_files and initial_files < list_data_files(tmp_path / "pv_1")


def test_writers_sharing_store_do_not_overwrite_each_other(spark, tmp_path):
    store = FileStore(f"{tmp_path}/store")
    report_names = ["pv_by_ip"]
    context = ReportContext(SITE)
    first_job, second_job = (
        IntervalReports(spark, f"{tmp_path}/{n}", report_names, context, store)
        for n in range(2)
    )
    store_reports(log(spark, ["1.1.1.1"] * 5), report_names, context, store)
    process_batches(first_job, [(0, "1.1.1.1")])
    process_batches(second_job, [(0, "1.1.1.1")] * 3)
    process_batches(first_job, [(0, "1.1.1.1")], [(9, "1.1.1.1")])
    stored_df = read_items(spark, store, resolve_reports(report_names)).select(
        "batch_start", "num"
    )
    assert_rows_equal(stored_df, [(None, 5), (at(0), 2), (at(0), 3)])


def test_running_totals_write_only_changed_keys(spark, awkward_data, tmp_path):
    broker = FakeBroker(spark, tmp_path)
    range_index = DataSet(spark, awkward_data).range_index()
    broker.deliver([make_message(n, 5, f"1.1.1.{n}") for n in range(50)])
    broker.deliver(
        [
            make_message(0, 5, "1.1.1.0"),
            make_message(50, 6, "1.1.1.1"),
            make_message(51, 4, "1.1.1.2"),
        ]
    )
    RunningPageViews(spark, f"{tmp_path}/views").catch_up(broker.feed)
    NewVisitors(
        spark, f"{tmp_path}/new", log(spark, ["1.1.1.3"]), range_index
    ).catch_up(broker.feed)
    page_views_df = spark.read.parquet(f"{tmp_path}/views/page_views/changes/epoch=1")
    assert_rows_equal(
        page_views_df, [("1.1.1.1", 2, at(5), at(6)), ("1.1.1.2", 2, at(4), at(5))]
    )
    new_visitors_df = spark.read.parquet(
        f"{tmp_path}/new/new_visitors/changes/epoch=1"
    ).drop("location")
    assert_rows_equal(new_visitors_df, [("1.1.1.2", at(4))])


def test_screening_loads_new_verdicts_without_applying_them_retroactively(
    spark, tmp_path
):
    verdicts = [(1, "1.1.1.1", True, at(10)), (2, "1.1.1.1", None, at(11))]
    job = VerdictScreening(
        spark,
        str(tmp_path),
        lambda: create_dataframe(spark, SCHEMAS["ip_verdicts"], verdicts),
    )
    process_batches(job, [(9, "1.1.1.1"), (10, "1.1.1.1"), (12, "1.1.1.1"), (12, "")])
    verdicts += [(3, "1.1.1.1", True, at(20)), (4, "1.1.1.1", False, at(20))]
    job.process(
        create_dataframe(
            spark,
            SCHEMAS["log_messages"],
            [make_message(4, 20, "1.1.1.1"), make_message(3, 12, "")],
        ),
        1,
    )
    assert_rows_equal(
        job.result().select("msg_offset", "verdict_id", "blocked"),
        [(0, None, False), (1, 1, True), (2, 1, True), (3, None, False), (4, 4, False)],
    )


def test_raw_ingest_keeps_duplicates_and_is_idempotent_on_restart(spark, tmp_path):
    broker = FakeBroker(spark, tmp_path)
    for messages in (
        [make_message(0, 0, "a"), make_message(0, 0, "a"), make_message(1, 0, None)],
        [],
        [make_message(2, 0, "")],
    ):
        broker.deliver(messages)
        ingest_raw_lines(broker.feed, f"{tmp_path}/job").awaitTermination()
    assert_rows_equal(
        read_raw_lines(spark, f"{tmp_path}/job").select("line"), [("a",), ("a",), ("",)]
    )


def test_running_job_processes_new_messages(spark, tmp_path):
    broker = FakeBroker(spark, tmp_path)
    job = RunningPageViews(spark, f"{tmp_path}/job")
    query = job.start(broker.feed, every_seconds=1)
    try:
        for offset in range(2):
            broker.deliver([make_message(offset, offset, "1.1.1.1")])
            query.processAllAvailable()
            assert collect_rows(job.result()) == [
                ("1.1.1.1", offset + 1, at(0), at(offset))
            ]
    finally:
        query.stop()


def test_restart_rejects_changed_settings(spark, tmp_path):
    broker = FakeBroker(spark, tmp_path)
    FloodBans(spark, f"{tmp_path}/job").catch_up(broker.feed)
    with pytest.raises(ValueError, match="was started with"):
        FloodBans(spark, f"{tmp_path}/job", threshold=3).catch_up(broker.feed)


def test_interval_must_divide_hour_evenly(spark, tmp_path):
    store = FileStore(str(tmp_path))
    with pytest.raises(ValueError, match="divide an hour"):
        IntervalReports(
            spark,
            str(tmp_path),
            ["pv_by_ip"],
            ReportContext(SITE),
            store,
            interval_seconds=7,
        )
