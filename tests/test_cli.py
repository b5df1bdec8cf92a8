"""End-to-end CLI tests, from argument parsing to stored output."""

import gzip
import json

import pytest

from footfall.cli import main
from footfall.plans import intervals, live, loading, standard
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    make_request_line,
    read_stored_collection,
    thread,
    make_url,
)


def test_batch_appends_selected_reports(spark, tmp_path):
    (tmp_path / "log").write_text(
        "\n".join(make_request_line(referrer=make_url(thread(n))) for n in (1, 2, 2))
    )
    main(
        f"batch --log {tmp_path}/log --site http://forum.example.com --store {tmp_path}/store "
        "--format json --reports top_articles,pv_by_ip --top-articles 1".split()
    )
    assert_rows_equal(
        read_stored_collection(spark, tmp_path / "store/Top50_3", "json"),
        [("2", make_url(thread(2)))],
    )
    assert_rows_equal(
        read_stored_collection(spark, tmp_path / "store/pv_1", "json"),
        [("10.0.0.1", "3")],
    )


@pytest.mark.parametrize("layout", ["strings", "typed"])
def test_long_url_list_can_be_rebuilt_from_stored_chunks(spark, tmp_path, layout):
    urls = [make_url(f"/{n:04}") for n in range(2500)]
    (tmp_path / "log").write_text(
        "\n".join(make_request_line(referrer=url) for url in reversed(urls))
    )
    main(
        f"batch --log {tmp_path}/log --site a --store {tmp_path} --reports urls_by_ip --layout {layout}".split()
    )
    chunks = sorted(
        read_stored_collection(spark, tmp_path / "urls_by_ip").collect(),
        key=lambda row: int(row.chunk_no),
    )
    url_lists = [
        json.loads(row.urls) if layout == "strings" else row.urls for row in chunks
    ]
    assert url_lists == [urls[:1000], urls[1000:2000], urls[2000:]]


def test_stream_resumes_without_double_counting_and_rolls_up(
    spark, small_data, tmp_path
):
    for _ in range(2):
        main(
            f"stream --brokers recorded:{small_data} --folder {tmp_path}/job --store {tmp_path}/store "
            "--site http://forum.example.com/ --once".split()
        )
    _, expected = run_duckdb_query(small_data, intervals.STREAM_SUSPICIOUS_IPS_SQL)
    expected = [
        (start, str(count), f"Some({ip})" if ip else "None")
        for start, _, ip, count in expected
    ]
    assert_rows_equal(
        read_stored_collection(spark, tmp_path / "store/danger_IP_8"), expected
    )
    assert len(list(tmp_path.rglob("*.parquet"))) < 30

    main(
        f"rollup --store {tmp_path}/store --folder {tmp_path} --since 2024-03-11T00:30".split()
    )
    columns, expected = run_duckdb_query(small_data, loading.STORED_REPORT_ROLLUP_SQL)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/hourly_totals").select(columns), expected
    )


def test_load_commands_ingest_new_files_incrementally(spark, tmp_path, capsys):
    (tmp_path / "logs").mkdir()
    options = f"--log {tmp_path}/logs --folder {tmp_path}"
    for name in ("a.log.gz", "b.log.gz"):
        (tmp_path / "logs" / name).write_bytes(
            gzip.compress(make_request_line(referrer=make_url(thread(1))).encode())
        )
        main(f"load-requests {options} --log {tmp_path}/logs/{name}".split())
        main(f"load-articles {options} --site http://forum.example.com/".split())
        # Corrupt the loaded file so the test fails if it is read again.
        (tmp_path / "logs" / name).write_bytes(b"no longer gzip")
    assert capsys.readouterr().out.count("new files loaded: 1") == 2
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/article_totals").select("num", "files"),
        [(2, 2)],
    )
    assert spark.read.parquet(f"{tmp_path}/requests").count() == 2


def test_watch_writes_plain_parquet_table(spark, awkward_data, tmp_path):
    main(
        f"watch bans --brokers recorded:{awkward_data} --folder {tmp_path} --once".split()
    )
    columns, expected = run_duckdb_query(awkward_data, live.STREAM_IP_BANS_SQL)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/bans").select(columns), expected)


def test_query_writes_result(spark, small_data, tmp_path):
    main(["query", "pv_by_ip", "--data", small_data, "--output", f"{tmp_path}/result"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        run_duckdb_query(small_data, standard.PV_BY_IP_SQL)[1],
    )


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "pv_by_ip: Lines per client address." in capsys.readouterr().out.splitlines()


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("batch --log a --site b --store c", "needs --ranges and --boards"),
        (
            "batch --log a --site b --store mongodb://c --reports pv_by_ip",
            "needs --database",
        ),
        ("batch --log a --site b --store c --reports nope", "choose reports among"),
        ("watch leaderboard --brokers a --folder b", "needs --site"),
    ],
)
def test_invalid_arguments_fail_before_spark_starts(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
