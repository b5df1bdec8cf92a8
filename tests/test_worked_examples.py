"""Test report boundary conditions on small inputs against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.plans.index import get_all_queries
from tests.support import (
    assert_rows_equal,
    at,
    make_log_rows,
    make_message,
    make_request_line,
    collect_rows,
    thread,
    make_url,
    write_dataset,
)

A, B, C = "10.0.0.1", "10.0.0.2", "10.0.1.1"
DAY = 86_400
IP_RANGE_ROWS = [
    (1, "10.0.0.0\t10.0.0.1\tNorth City"),
    (2, "10.0.0.2\t10.0.0.255\tNorth"),
]
BOARD_ROWS = [(n, f'{{"id": "{n}", "name": "Board {n}"}}') for n in (1, 2, 3)]


def date_from_offset(day_offset):
    return at(day_offset * DAY).date()


def make_post_request(second, client, path="/forum.php", **fields):
    return make_request_line(second, client, path, method="POST", **fields)


def make_verdict_row(verdict_id, ip, abusive, second=0):
    return (verdict_id, ip, abusive, at(second))


def make_case(lines, expected, **tables):
    return {"access_log": make_log_rows(lines), **tables}, expected


# Ten pages, more than the route search covers in one pass.
LONG_ROUTE = [f"/{letter}.php" for letter in "abcdefghij"]

CASES = {
    "daily_pv_uv": make_case(
        [
            make_request_line(0, A),
            make_request_line(1, "-", "/a.png"),
            make_request_line(6 * DAY, B),
            make_request_line(7 * DAY, B),
        ],
        [
            (date_from_offset(0), 2, 1, 1, 1, 1),
            (date_from_offset(6), 1, 1, 1, 1, 2),
            (date_from_offset(7), 1, 1, 1, 0, 1),
        ],
    ),
    "visitor_retention": make_case(
        [
            make_request_line(0, A),
            make_request_line(DAY - 1, B),
            make_request_line(2 * DAY, A),
            make_request_line(2 * DAY, C),
        ],
        [
            (date_from_offset(0), 0, 2, 2, 1.0),
            (date_from_offset(0), 2, 1, 2, 0.5),
            (date_from_offset(2), 0, 1, 1, 1.0),
        ],
    ),
    "visitors_online": make_case(
        [
            make_request_line(50 * 60 + 59, A),
            make_request_line(51 * 60, A),
            make_request_line(65 * 60, B),
        ],
        [(at(60 * minute), 1 + (minute == 65)) for minute in range(50, 80)],
    ),
    "traffic_cube": make_case(
        [make_request_line(0, A, sent=5), make_request_line(1, A, sent="x")],
        [
            (day, method, source, 2, 1, 5)
            for day in (date_from_offset(0), None)
            for method in ("GET", None)
            for source in ("direct", None)
        ],
    ),
    "referrer_sources": make_case(
        [
            make_request_line(),
            make_request_line(referrer="app:x"),
            make_request_line(0, A, "/a.png", "HTTPS://Other.example:8/", sent=7),
        ],
        [
            ("direct", None, 1, 1, 1, 0),
            ("other", None, 1, 1, 1, 0),
            ("external", "other.example", 1, 1, 0, 7),
        ],
    ),
    "visit_sessions": make_case(
        [
            make_request_line(0, A, "/a.png", "first"),
            make_request_line(0, A, "/", "second"),
            make_request_line(1800),
            make_request_line(3601),
        ],
        [(A, at(0), at(1800), 3, 2, "first"), (A, at(3601), at(3601), 1, 1, None)],
    ),
    "landing_exit_pages": make_case(
        [
            make_request_line(0),
            make_request_line(1800, A, "/a.php"),
            make_request_line(3000, A, "/a.png"),
            make_request_line(3601),
        ],
        [("/", 2, 2, 1, 1, 0.5), ("/a.php", 1, 0, 1, 0, None)],
    ),
    "visit_sources": make_case(
        [
            make_request_line(0, A, "/", "http://x.example/"),
            make_post_request(30, A),
            make_request_line(0, B, "/", "http://x.example/b"),
        ],
        [("external", "x.example", 2, 1.5, 15.0, 1)],
    ),
    "page_dwell_times": make_case(
        [make_request_line(second) for second in (1790, 1800, 3600, 5401, 5421)],
        [("/", 3, 20, 1800)],
    ),
    "search_funnel": make_case(
        [make_request_line(5, client, "/search.php") for client in (A, B, C)]
        + [
            make_request_line(6, A, thread(1)),
            make_post_request(7, A),
            make_request_line(5, B, thread(1)),
            make_post_request(9, B),
        ]
        + [make_request_line(6, C, thread(1)), make_post_request(6, C)],
        [(date_from_offset(0), 3, 2, 1)],
    ),
    "frequent_visit_routes": make_case(
        [
            make_request_line(900 * n, f"10.0.0.{octet}", page)
            for octet in range(5)
            for n, page in enumerate(LONG_ROUTE)
            for _ in "12"
        ]
        + [
            make_request_line(900 * 9 + 1801, f"10.0.0.{octet}", "/late.php")
            for octet in range(5)
        ]
        + [make_request_line(-1, f"10.0.0.{octet}", "/rare.php") for octet in range(4)],
        [
            (" ".join(LONG_ROUTE[start:end]), end - start, 5, 0.5)
            for start in range(10)
            for end in range(start + 2, 11)
        ],
    ),
    "region_share": make_case(
        [A, B, B, C, ""],
        [
            ("domestic", "City", 1, 0.2, 0.6),
            ("domestic", "Land", 2, 0.4, 0.6),
            ("unknown", None, 2, 0.4, 0.4),
        ],
        ip_range_lines=IP_RANGE_ROWS,
        place_regions=[("North", "Land", True), ("North C", "City", True)],
    ),
    "hourly_location_share": make_case(
        [
            make_request_line(0, A),
            make_request_line(3599, C),
            make_request_line(3600, B),
        ],
        [
            (at(0), "North City", 1, 0.5),
            (at(0), None, 1, 0.5),
            (at(3600), "North", 1, 1.0),
        ],
        ip_range_lines=IP_RANGE_ROWS,
    ),
    "range_gap_traffic": make_case(
        [A, "10.0.1.0", "10.0.001.0", C],
        [(0, (10 << 24) - 1, 0, 0), ((10 << 24) + 256, 2**32 - 1, 3, 2)],
        ip_range_lines=IP_RANGE_ROWS,
    ),
    "top_boards_by_location": make_case(
        [f"{A} fid={n}" for n in (2, 2, 3, 1, 9)] + [f"{C} fid=1"],
        [
            ("North City", f"{n}", f"Board {n}", count, rank)
            for n, count, rank in ((2, 2, 1), (1, 1, 2), (3, 1, 3))
        ],
        ip_range_lines=IP_RANGE_ROWS,
        board_lines=BOARD_ROWS,
    ),
    "visitor_profiles": make_case(
        [
            f"{A} fid=2",
            f"{A} fid=1",
            f"{A} fid=9 {make_url(thread(1))} ",
            f"{A} fid=9 {make_url(thread(1))} ",
            C,
        ],
        [(A, 4, "North City", 2, 1, "1"), (C, 1, None, 1, 0, None)],
        ip_range_lines=IP_RANGE_ROWS,
        board_lines=BOARD_ROWS,
    ),
    "daily_top_articles": make_case(
        [
            make_request_line(second, A, "/", make_url(thread(n)))
            for second, n in ((0, 2), (1, 2), (DAY - 1, 1), (DAY, 1))
        ],
        [
            (date_from_offset(0), make_url(thread(2)), 2, 1, 1),
            (date_from_offset(0), make_url(thread(1)), 1, 1, 2),
            (date_from_offset(1), make_url(thread(1)), 1, 1, 1),
        ],
    ),
    "trending_threads": make_case(
        [
            make_request_line(day * DAY, client, thread(1))
            for day, client in ((0, A), (1, A), (1, B), (2, A), (4, A))
        ],
        [
            (date_from_offset(0), 1, 1, 0, 1, 1),
            (date_from_offset(1), 1, 2, 1, 1, 1),
            (date_from_offset(4), 1, 1, 0, 1, 1),
        ],
    ),
    "related_threads": make_case(
        [
            make_request_line(second, A, thread(n))
            for second, n in ((0, 1), (0, 1), (1800, 2), (3601, 3), (3601, 1))
        ],
        [(1, 2, 1, 1), (3, 1, 1, 1)],
    ),
    "search_terms": make_case(
        [
            make_request_line(0, A, "/", make_url(f"/search.php?kw={term}"))
            for term in ("A++b+", "a%20B&x=1", "%ff", "+")
        ],
        [("a b", 2, 1)],
    ),
    "frequent_board_sets": make_case(
        [
            f"10.0.0.{n} fid={board}"
            for n in range(5)
            for board in (1, 2, 2, 9, 3)[: 5 - (n == 0)]
        ],
        [("1", 1, 5), ("2", 1, 5), ("1,2", 2, 5)],
        board_lines=BOARD_ROWS,
    ),
    "attack_suspects": make_case(
        [make_request_line(60 * n) for n in range(3)]
        + [make_request_line(180)] * 5
        + [make_request_line(240, client) for client in (B, B, A, A, C, "-")],
        [(at(240), A, 2, 6, 1), (at(240), B, 2, 6, 2), (at(240), C, 1, 6, 3)],
    ),
    "ip_peak_rates": make_case(
        [make_request_line(second) for second in (0, 60, 3570, 3629, 9000, 9001)],
        [(A, 6, 2, at(3629))],
    ),
    "rate_limit_impact": make_case(
        [make_request_line(59, A)] * 11
        + [make_request_line(60, A)] * 5
        + [make_request_line(0, B)] * 6,
        [
            (5, 7, 2, 1, 1),
            (10, 1, 1, 1, 0),
            *((limit, 0, 0, 0, 0) for limit in (20, 50, 100, 200)),
        ],
        ip_verdicts=[make_verdict_row(1, A, True), make_verdict_row(2, B, False)],
    ),
    "login_bursts": make_case(
        [make_post_request(300 * n, A, "/member.php", status=n % 2) for n in range(10)]
        + [make_post_request(300 * n + (n == 9), B, "/member.php") for n in range(10)],
        [(A, at(0), at(2700), 10, 5)],
    ),
    "suspicious_subnets": make_case(
        [make_request_line(0, client) for client in (A, B, C, C, C)],
        [
            (date_from_offset(0), 10 << 24, 2, 2, 1),
            (date_from_offset(0), (10 << 24) + 256, 1, 3, 2),
        ],
    ),
    "firewall_deny_list": make_case(
        ["10.0.0.8", "10.0.0.001", A],
        [("10.0.0.0/29", 2, 2), ("10.0.0.9/32", 1, 0), ("10.0.1.0/24", 2, 0)],
        ip_verdicts=[
            *(
                make_verdict_row(n, ip, True)
                for n, ip in enumerate(
                    [A, "10.0.0.6", "10.0.0.9", C, "10.0.1.255", "10.0.2.0"]
                )
            ),
            make_verdict_row(9, "10.0.2.0", False),
            make_verdict_row(10, A, None, 5),
            make_verdict_row(11, "999.0.0.1", True),
        ],
    ),
    "log_quality_audit": make_case(
        [
            "",
            "  ",
            "#Fields",
            "cut",
            make_request_line(),
            make_request_line(),
            make_request_line(DAY),
            make_request_line(0, "-"),
        ],
        [("ex240311.log", 8, 2, 1, 4, 1, 1, 1, 1)],
    ),
    "log_silences": make_case(
        [make_request_line(second) for second in (0, 1800, 3601)],
        [(at(1800), at(3601), 1801)],
    ),
    "feed_archive_reconcile": make_case(
        [make_request_line(0)] * 2,
        [(at(0), 2, 2, 1, 1, 1)],
        log_messages=[
            make_message(0, 0, make_request_line(0)),
            make_message(0, 0, make_request_line(0)),
            make_message(1, 0, make_request_line(1)),
        ],
    ),
    "endpoint_health": make_case(
        [
            make_request_line(0, A, thread(n), status=n % 2, sent=2, millis=n)
            for n in range(1, 21)
        ],
        [(date_from_offset(0), "/thread-N-N-N.html", 20, 10, 40, 10, 19, 20)],
    ),
    "server_peak_load": make_case(
        [
            make_request_line(5, millis=1000),
            make_request_line(6, millis=1001),
            make_request_line(7, millis=DAY * 1000),
            make_request_line(60, millis=0),
        ]
        + [
            make_request_line(7300, sent="x", millis="x"),
            make_request_line(2 * DAY, millis=0),
        ],
        [
            (at(0), 4, 2, at(7), 300),
            (at(7200), 1, 1, at(7200), 0),
            (at(2 * DAY), 1, 0, at(2 * DAY), 100),
        ],
    ),
    "stream_surge_suspects": make_case(
        [],
        [(at(20), A, 7, 7, 1)],
        log_messages=[
            make_message(n, second, A)
            for n, second in enumerate([0] + [10] * 3 + [20] * 7 + [330] * 50)
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        name: write_dataset(tmp_path_factory.mktemp(name), **CASES[name][0])
        for name in names
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda query_name: collect_rows(
                    get_all_queries()[query_name](spark, data_dirs[query_name])
                ),
                name,
            )
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    assert_rows_equal(results[name].result(), CASES[name][1])
