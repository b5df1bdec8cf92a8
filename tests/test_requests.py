"""Tests for parsing log lines into requests, using synthetic lines, many deliberately malformed."""

from datetime import date

from footfall.operators.requests import (
    REQUEST_FIELDS,
    rejection_reason,
    with_request_columns,
)
from tests.support import (
    HOST,
    at,
    log,
    make_request_line,
    requests,
    collect_rows,
    thread,
)


def test_parses_typed_fields(spark):
    line = make_request_line(
        61, "-", "/a.png", agent="-", status="x", sent=3_000_000_000, millis="1" * 13
    )
    assert collect_rows(
        requests(spark, [line]).select("requested_at", "day", *REQUEST_FIELDS)
    ) == [
        (
            at(61),
            date(2024, 3, 11),
            "GET",
            "/a.png",
            None,
            None,
            None,
            HOST,
            None,
            3_000_000_000,
            50,
            None,
        )
    ]


def test_parses_date_before_unix_epoch(spark):
    line = make_request_line(1).replace("2024-03-11", "1969-12-31")
    assert collect_rows(requests(spark, [line]).select("day", "second")) == [
        (date(1969, 12, 31), -86399)
    ]


def test_flags_pages_and_extracts_thread_ids(spark):
    cases = {
        "/": (True, None),
        "/a.php": (True, None),
        "/a.PHP": (False, None),
        thread("007", 3): (True, 7),
        thread("9" * 18): (True, 10**18 - 1),
        thread("9" * 19): (True, None),
        thread(1) + "\n": (False, None),
        "/x" + thread(1): (True, None),
    }
    parsed_df = requests(spark, [make_request_line(path=path) for path in cases])
    assert collect_rows(parsed_df.select("is_page", "thread_id")) == list(
        cases.values()
    )


def test_non_request_lines_have_rejection_reason(spark):
    cases = {
        None: "no_value",
        "": "blank",
        "  ": "blank",
        "#Fields: date time": "header",
        make_request_line() + " ": "empty_field",
        make_request_line() + " x": "field_count",
        make_request_line().replace(" GET ", "\tGET\t"): "field_count",
        make_request_line().replace("00:00:00", "24:00:00"): "bad_time",
        make_request_line().replace("00:00:00", "23:59:60"): "bad_time",
        make_request_line().replace("2024-03-11", "2023-02-29"): "bad_time",
        make_request_line().replace("2024-03-11", "2024-3-11"): "bad_time",
    }
    parsed_df = with_request_columns(log(spark, list(cases)))
    assert collect_rows(
        parsed_df.select("is_request", "day", "client", rejection_reason())
    ) == [(False, None, None, reason) for reason in cases.values()]
