"""Tests for batch job output and rerun behavior."""

from datetime import UTC, date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from footfall.jobs.address_locations import AddressLocations
from footfall.jobs.article_totals import ArticleTotals
from footfall.jobs.batch_reports import run_batch_reports
from footfall.jobs.hourly_rollup import HourlyRollup
from footfall.jobs.report_setup import ReportConfig
from footfall.jobs.request_table import RequestTable
from footfall.jobs.side_tables import import_ranges
from footfall.plans.data_set import SITE, DataSet
from footfall.reports.catalog import (
    REPORTS,
    StorageLayout,
    ReportContext,
    compute_reports,
)
from footfall.reports.visits import visit_sessions
from footfall.sources.files import LogFiles
from footfall.sources.tables import SCHEMAS
from footfall.storage.stores import FileStore
from footfall.storage.tables import ParquetTable
from footfall.streaming.interval_reports import IntervalReports
from tests.support import (
    assert_rows_equal,
    at,
    list_data_files,
    create_dataframe,
    log,
    make_log_rows,
    create_numbered_lines_df,
    make_request_line,
    collect_rows,
    read_stored_collection,
    thread,
    make_url,
)


@pytest.fixture
def run_on_files(spark, tmp_path):
    """Provide a function that runs the batch job on log lines and returns a collection reader."""
    (tmp_path / "ranges").write_text(
        "119.167.246.0\t119.167.246.255\tTown,Net\nbroken\n"
    )
    (tmp_path / "boards").write_text(
        '{"id": "7", "name": "Old"}\n{"id": "7", "name": "New"}\n'
    )

    def run(lines, report_names, layout=StorageLayout.STRINGS):
        (tmp_path / "log").write_text("".join(f"{line}\n" for line in lines))
        store = FileStore(f"{tmp_path}/store")
        lookup_paths = f"{tmp_path}/ranges", f"{tmp_path}/boards"
        run_batch_reports(
            spark,
            [f"{tmp_path}/log"],
            ReportConfig(SITE, report_names, store, *lookup_paths, layout),
        )
        return lambda collection: read_stored_collection(
            spark, f"{store.root}/{collection}"
        )

    return run


def test_string_layout_writes_expected_schemas_and_rows(run_on_files):
    pages = [thread(1), "/forum.php?fid=7", "/search.php?mod=blog", "/home.php"]
    lines = (
        [
            make_request_line(0, "119.167.246.9", referrer=make_url(page))
            for page in pages
        ]
        + ["1.1.1.1"] * 3
        + [""]
    )
    read_collection = run_on_files(
        lines, [name for name, report in REPORTS.items() if not report.intervals_only]
    )
    expected = {
        "pv_1": ("ip", "num", [("119.167.246.9", "4"), ("1.1.1.1", "3"), ("", "1")]),
        "IP_rate_2": (
            "loc",
            "rate",
            [
                ("(2007496192,2007496447,Town,Net)", "0.5"),
                ("unmatched", "0.375"),
                ("None", "0.125"),
            ],
        ),
        "Top50_3": ("num", "url", [("1", make_url(thread(1)))]),
        "module_pv_4": ("num", "type", [("1", "[7,New,null]")]),
        "search_use_num_5": ("search", "num", [("blog", "1")]),
        "navi_6": ("type", "num", [("home", "1")]),
        "direct_or_indirect_7": ("type", "num", [("inDirect", "4"), ("direct", "4")]),
        "danger_IP_8": (
            "num",
            "ip",
            [("4", "Some(119.167.246.9)"), ("3", "Some(1.1.1.1)")],
        ),
    }
    for collection, (first_col, second_col, rows) in expected.items():
        assert read_collection(collection).dtypes == [
            (first_col, "string"),
            (second_col, "string"),
        ]
        assert_rows_equal(read_collection(collection), rows)
    assert ("1.1.1.1", "0", "[null,null,null]") in collect_rows(
        read_collection("urls_by_ip")
    )
    assert ("GET", "4") in collect_rows(read_collection("word_count"))
    assert_rows_equal(
        read_collection("rejected_ip_ranges"),
        [(2, "broken", "malformed", None, None, None)],
    )


def test_short_string_layout_uses_single_precision_rates(run_on_files):
    read_collection = run_on_files(
        ["119.167.246.9"] * 30 + [""] * 64,
        ["location_share"],
        StorageLayout.SHORT_STRINGS,
    )
    assert (
        dict(collect_rows(read_collection("IP_rate_2")))[
            "(2007496192,2007496447,Town,Net)"
        ]
        == "0.31914893"
    )


def test_reruns_append_and_empty_log_adds_no_rows(run_on_files):
    for lines in (["1.1.1.1"], [], ["1.1.1.1"]):
        read_collection = run_on_files(lines, ["pv_by_ip"])
    assert_rows_equal(read_collection("pv_1"), [("1.1.1.1", "1")] * 2)
    assert read_collection("rejected_ip_ranges").count() == 1


@pytest.mark.parametrize(
    ("name", "complaint"),
    [
        ("board_pv", "needs the boards"),
        ("nope", "among"),
        ("url_lists_by_ip", "only the intervals"),
    ],
)
def test_invalid_report_selection_raises_value_error(spark, name, complaint):
    with pytest.raises(ValueError, match=complaint):
        compute_reports(log(spark, []), [name], ReportContext(SITE))


def test_top_k_breaks_ties_by_ascending_key_with_nulls_last(spark):
    lines_df = log(
        spark, ["9.9.9.9", "9.9.9.9", "2.0.0.0", "10.0.0.0", " ", "", "", ""]
    )
    top_ips_df = compute_reports(
        lines_df, ["suspicious_ips"], ReportContext(SITE, top_addresses=3)
    )["suspicious_ips"]
    assert_rows_equal(
        top_ips_df, [(1, "9.9.9.9", 2), (2, "10.0.0.0", 1), (3, "2.0.0.0", 1)]
    )


def test_accepted_and_rejected_ranges_are_stored_separately(spark, tmp_path):
    lines = ["0.0.0.1\t0.0.0.5\tA", "0.0.0.5\t0.0.0.6\tB"]
    import_ranges(create_numbered_lines_df(spark, lines), FileStore(str(tmp_path)))
    assert_rows_equal(
        read_stored_collection(spark, tmp_path / "ip_ranges"), [(1, 5, "A")]
    )
    rejected_df = read_stored_collection(spark, tmp_path / "rejected_ip_ranges")
    assert_rows_equal(rejected_df, [(2, lines[1], "overlap", 5, 6, "B")])


def test_late_rows_are_partitioned_by_event_date_and_reload_is_idempotent(
    spark, tmp_path
):
    first_batch = make_log_rows([make_request_line(5), "#header"], "ex240311.log")
    second_batch = make_log_rows(
        [make_request_line(86_405), make_request_line(6), "cut"], "ex240312.log"
    )
    table = RequestTable(spark, str(tmp_path))
    for rows in (first_batch, second_batch, second_batch):
        table.load(create_dataframe(spark, SCHEMAS["access_log"], rows))
    assert_rows_equal(
        table.requests.read([date(2024, 3, 11)]).select("requested_at"),
        [(at(5),), (at(6),)],
    )
    assert table.requests.read().count() == 3
    assert_rows_equal(
        table.quarantine.read().drop("file_no"),
        [
            (2, "ex240311.log", "header", "#header"),
            (3, "ex240312.log", "field_count", "cut"),
        ],
    )


def write_log_file(spark, root, file_name, lines):
    (root / file_name).parent.mkdir(parents=True, exist_ok=True)
    (root / file_name).write_text("\n".join(lines))
    return LogFiles(spark, [str((root / file_name).parent)], str(root))


def test_loads_files_with_same_basename_from_different_servers(spark, tmp_path):
    table = RequestTable(spark, str(tmp_path))
    totals = ArticleTotals(spark, str(tmp_path), SITE)
    line_counts = {"web 1/ex[1]+%20.log": 2, "web2/ex[1]+%20.log": 1}
    for name, count in line_counts.items():
        files = write_log_file(
            spark,
            tmp_path / "logs",
            name,
            [make_request_line(referrer=make_url(thread(1)))] * count,
        )
        table.load_files(files)
        assert totals.load_files(files) == [name]
    assert (
        totals.load_files(LogFiles(spark, [f"{tmp_path}/logs"], f"{tmp_path}/logs"))
        == []
    )
    assert_rows_equal(totals.read(), [(make_url(thread(1)), 3, 2, *line_counts)])
    file_by_line_id = dict(collect_rows(table.read().select("line_id", "file_name")))
    assert sorted(file_by_line_id.values()) == [
        name for name, count in line_counts.items() for _ in range(count)
    ]


def test_reloading_file_replaces_all_its_rows(spark, tmp_path):
    table = RequestTable(spark, str(tmp_path))
    for lines in (
        [make_request_line(-5), make_request_line(1), make_request_line(2)[:30]],
        [
            make_request_line(0),
            make_request_line(1),
            make_request_line(2),
            make_request_line(3),
        ],
    ):
        table.load_files(
            write_log_file(spark, tmp_path / "logs", "web/ex240311.log", lines)
        )
    assert_rows_equal(
        table.read().select("line_id", "requested_at"),
        [(n + 1, at(n)) for n in range(4)],
    )
    assert_rows_equal(table.quarantine.read(), [])


def test_sessions_from_stored_requests_match_sessions_from_raw_logs(
    spark, awkward_data, tmp_path
):
    dataset = DataSet(spark, awkward_data)
    table = RequestTable(spark, str(tmp_path))
    table.load(dataset.lines())
    assert_rows_equal(
        visit_sessions(table.read()), collect_rows(visit_sessions(dataset.requests()))
    )


def create_article_lines_df(spark, threads_by_file):
    rows = [
        (name, f"x {make_url(thread(n))}")
        for name, thread_ids in threads_by_file.items()
        for n in thread_ids
    ]
    return create_dataframe(spark, "file_name string, line string", rows)


def test_article_totals_skip_already_loaded_files(spark, tmp_path):
    totals = ArticleTotals(spark, str(tmp_path), SITE)
    assert totals.load(create_article_lines_df(spark, {"b": [1, 1, 2]})) == ["b"]

    input_df = create_article_lines_df(spark, {"a": [1], "b": [1, 1, 2], "c": [3]})
    input_df.write.parquet(f"{tmp_path}/offered")
    fail_on_reread = F.when(
        F.col("file_name") == "b", F.raise_error("read again")
    ).otherwise(F.col("line"))
    assert totals.load(
        spark.read.parquet(f"{tmp_path}/offered").withColumn("line", fail_on_reread)
    ) == ["a", "c"]
    assert totals.load(input_df) == []
    expected = {1: (3, 2, "a", "b"), 2: (1, 1, "b", "b"), 3: (1, 1, "c", "c")}
    assert_rows_equal(
        totals.read(),
        [(make_url(thread(n)), *values) for n, values in expected.items()],
    )


@pytest.mark.parametrize("failing_step", ["fold", "_apply_staged"])
def test_article_load_can_be_retried_after_partial_failure(
    spark, tmp_path, failing_step
):
    totals = ArticleTotals(spark, str(tmp_path), SITE)
    with patch.object(ParquetTable, failing_step, side_effect=OSError), pytest.raises(
        OSError
    ):
        totals.load(create_article_lines_df(spark, {"a": [1]}))
    totals.load(create_article_lines_df(spark, {"b": [1]}))
    totals.load(create_article_lines_df(spark, {"a": [1]}))
    assert_rows_equal(totals.read(), [(make_url(thread(1)), 2, 2, "a", "b")])


def test_apply_release_is_idempotent(spark, tmp_path):
    locations = AddressLocations(spark, str(tmp_path))
    lines_df = log(
        spark, ["0.0.0.1", "0.0.0.2", "0.0.0.3", "0.0.0.4", "0.0.0.9", "0.0.0.9", ""]
    )
    locations.create(
        lines_df, 1, create_numbered_lines_df(spark, ["0.0.0.1\t0.0.0.3\tA"])
    )
    for _ in range(2):
        locations.apply_release(
            2,
            create_numbered_lines_df(
                spark, ["0.0.0.2\t0.0.0.2\tA", "0.0.0.3\t0.0.0.4\tB", "bad"]
            ),
        )
    assert_rows_equal(
        locations.read(),
        [
            ("0.0.0.1", 1, "A", None, "lost"),
            ("0.0.0.2", 1, "A", "A", "same"),
            ("0.0.0.3", 1, "A", "B", "moved"),
            ("0.0.0.4", 1, None, "B", "gained"),
            ("0.0.0.9", 2, None, None, "same"),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/releases/2/rejected_ip_ranges").select("line"),
        [("bad",)],
    )


def test_apply_release_rewrites_only_changed_partitions(spark, tmp_path):
    def create_release_df(low_ip_location, high_ip_location):
        return create_numbered_lines_df(
            spark,
            [
                f"0.0.0.0\t0.0.0.9\t{low_ip_location}",
                f"200.0.0.0\t200.0.0.9\t{high_ip_location}",
            ],
        )

    locations = AddressLocations(spark, str(tmp_path))
    locations.create(
        log(spark, ["0.0.0.1", "200.0.0.1"]), 1, create_release_df("A", "X")
    )
    locations.apply_release(2, create_release_df("B", "X"))
    files_before = list_data_files(tmp_path / "address_locations" / "block=0")
    locations.apply_release(3, create_release_df("B", "Y"))
    assert files_before and files_before == list_data_files(
        tmp_path / "address_locations" / "block=0"
    )
    assert_rows_equal(
        locations.read(),
        [("0.0.0.1", 1, "B", "B", "same"), ("200.0.0.1", 1, "X", "Y", "moved")],
    )


def test_rollup_overwrites_only_reprocessed_hours(spark, tmp_path):
    store = FileStore(f"{tmp_path}/store")
    rollup = HourlyRollup(spark, str(tmp_path))
    job = IntervalReports(
        spark, str(tmp_path), ["pv_by_ip"], ReportContext(SITE), store
    )

    def process_batch(epoch, seconds):
        job.process(
            create_dataframe(
                spark,
                "arrived_at timestamp, line string",
                [(at(s), "") for s in seconds],
            ),
            epoch,
        )

    process_batch(0, [0] * 9 + [10] * 10 + [3600])
    rollup.run(store, ["pv_by_ip"])
    process_batch(1, [3700, 3701])
    for old_file in list_data_files(min(tmp_path.glob("store/pv_1/*/hour=*"))):
        # Corrupt the file so the test fails if the rollup reads a partition before the requested hour.
        old_file.write_bytes(b"no longer Parquet")
    rollup.run(store, ["pv_by_ip"], since=at(3700).replace(tzinfo=UTC))
    assert_rows_equal(
        rollup.read(), [(at(0), "pv_1", "", 19, 2, 10), (at(3600), "pv_1", "", 3, 2, 2)]
    )
