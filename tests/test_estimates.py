"""Compare sketch-based reports with exact results, using inputs large enough to saturate the sketches."""

from datetime import date
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from footfall.jobs.visitor_sketches import VisitorSketches
from footfall.operators.boards import build_board_lookup
from footfall.plans import estimates as queries
from footfall.plans import sql
from footfall.reports import estimates
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    create_numbered_lines_df,
    collect_rows,
)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_unique_visitors_are_exact_at_low_cardinality(spark, data):
    exact_sql = f"""
        WITH r AS (FROM {sql.CLIENT_REQUESTS})
        SELECT 'day', day, count(*), count(DISTINCT client) FROM r GROUP BY 2 UNION ALL
        SELECT 'week', date_trunc('week', day)::DATE, count(*), count(DISTINCT client) FROM r GROUP BY 2
        UNION ALL SELECT 'all', min(day), count(*), count(DISTINCT client) FROM r"""
    assert_rows_equal(
        queries.approx_unique_visitors(spark, data),
        run_duckdb_query(data, exact_sql)[1],
    )


def test_unique_visitors_are_estimated_from_bounded_sketches_at_high_cardinality(
    spark, tmp_path
):
    # Sunday has clients 0 to 199,999 and Monday has 100,000 to 299,999.
    requests_df = spark.range(400_000).selectExpr(
        "date_add(DATE '2024-03-10', int(id div 200000)) AS day",
        "string(id - id div 200000 * 100000) AS client",
    )
    sketches = VisitorSketches(spark, str(tmp_path))

    def estimate_visitors(df):
        sketches.summarize(df)
        return {
            (period, start): n
            for period, start, _, n in collect_rows(sketches.unique_visitors())
        }

    sunday = date(2024, 3, 10)
    monday = date(2024, 3, 11)
    periods = [
        ("day", sunday),
        ("day", monday),
        ("week", date(2024, 3, 4)),
        ("week", monday),
    ]
    baseline = estimate_visitors(requests_df)
    assert baseline == pytest.approx(
        {**dict.fromkeys(periods, 200_000), ("all", sunday): 300_000}, rel=0.03
    )
    assert estimate_visitors(requests_df.union(requests_df).repartition(5)) == baseline
    sketches_df = spark.read.parquet(f"{tmp_path}/visitor_sketches")
    assert [
        size < 132_000 for (size,) in sketches_df.select(F.length("sketch")).collect()
    ] == [True, True]


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {url for url, _, _ in actual} >= {
        url for url in exact_counts if exact_counts[url] >= 0.005 * total
    }
    for url, approx_count, actual_total in actual:
        assert (
            exact_counts[url] >= 0.003 * total
            and abs(approx_count - exact_counts[url]) <= 0.001 * total
        )
        assert actual_total == total


def test_heavy_urls_are_within_error_bounds_on_forum_data(spark, data):
    _, counts = run_duckdb_query(
        data,
        f"SELECT {sql.URL} AS url, count(*) FROM access_log WHERE url NOT NULL GROUP BY 1",
    )
    assert_heavy_hitters(
        collect_rows(queries.approx_heavy_urls(spark, data)), dict(counts)
    )


def test_heavy_urls_are_detected_in_long_tail_distribution(spark, many_tasks):
    page_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN 'edge' ELSE string(id) END"
    lines_df = spark.range(300_000, numPartitions=3).selectExpr(
        f"concat('http://', {page_expr}, ' ') AS line"
    )
    counts = {line.strip(): n for line, n in lines_df.groupBy("line").count().collect()}
    assert counts["http://edge"] == 1500
    assert_heavy_hitters(collect_rows(estimates.heavy_urls(lines_df)), counts)


def test_latency_quantiles_are_within_rank_error(spark, data):
    exact_sql = f"""SELECT date_trunc('hour', requested_at), list(millis ORDER BY millis)
                FROM {sql.REQUESTS} WHERE millis IS NOT NULL GROUP BY 1"""
    latencies_by_hour = dict(run_duckdb_query(data, exact_sql)[1])
    actual = collect_rows(queries.approx_latency_quantiles(spark, data))
    assert {hour: count for hour, count, *_ in actual} == {
        hour: len(latencies_by_hour[hour]) for hour in latencies_by_hour
    }
    for hour, count, *values in actual:
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count) + 1, count)
            assert (
                latencies_by_hour[hour][min_rank - 1]
                <= value
                <= latencies_by_hour[hour][max_rank - 1]
            )


def test_latency_quantiles_are_accurate_for_high_volume_hour(spark, many_tasks):
    requests_df = spark.range(1_000_000, numPartitions=20).selectExpr(
        "timestamp_seconds(id % 3600) AS requested_at", "id * 7919 % 1000000 AS millis"
    )
    ((_, count, *quantiles),) = collect_rows(estimates.latency_quantiles(requests_df))
    assert count == 1_000_000
    assert quantiles == pytest.approx([500_000, 950_000, 990_000], abs=3000)


def test_board_overlap_is_exact_for_small_audiences(spark, data):
    exact_sql = f"""SELECT id, list(DISTINCT {sql.IP}) FROM access_log JOIN {sql.BOARDS} ON id = {sql.BOARD_ID}
                WHERE {sql.IP} IS NOT NULL GROUP BY id"""
    ips = {
        board: set(audience) for board, audience in run_duckdb_query(data, exact_sql)[1]
    }
    expected = [
        (a, b, len(ips[a] | ips[b]), len(ips[a] & ips[b]))
        for a in ips
        for b in ips
        if a < b
    ]
    assert_rows_equal(queries.approx_board_overlap(spark, data), expected)


def test_board_overlap_is_within_tolerance_for_large_audiences(spark, join_mode):
    audiences = {
        "1": range(150_000),
        "2": range(100_000, 200_000),
        "3": range(149_990, 150_010),
    }
    lines_df = spark.range(0).selectExpr("'' AS line")
    for board, ids in audiences.items():
        line_expr = f"format_string('1.%d.%d.%d fid={board}', id div 10000, id div 100 % 100, id % 100)"
        lines_df = lines_df.union(
            spark.range(ids.start, ids.stop).selectExpr(line_expr)
        )
    boards = build_board_lookup(
        create_numbered_lines_df(spark, [f'{{"id": {board}}}' for board in "1234"])
    )
    actual = {
        (a, b): sizes
        for a, b, *sizes in collect_rows(estimates.board_overlap(lines_df, boards))
    }
    expected = {
        ("1", "2"): [200_000, 50_000],
        ("1", "3"): [150_010, 10],
        ("2", "3"): [100_000, 20],
    }
    assert actual == {
        pair: pytest.approx(sizes, abs=0.03 * sizes[0])
        for pair, sizes in expected.items()
    }
