"""Tests for IP range, board and user-agent lookups, checked against brute-force results."""

import random
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from footfall.operators.agents import with_agent_family
from footfall.operators.boards import build_board_lookup, parse_boards
from footfall.operators.ranges import (
    MAX_IPV4_ADDRESS,
    RangeIndex,
    find_range_gaps,
    validate_range_lines,
)
from footfall.sources.tables import SCHEMAS
from tests.awkward import BOARD_LINES, RANGE_LINES
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    create_numbered_lines_df,
    get_physical_plan,
    collect_rows,
)

RANGE_SCHEMA = "start_num bigint, end_num bigint, location string"


def test_assigns_status_to_each_range_line(spark):
    validated_rows = collect_rows(
        validate_range_lines(create_numbered_lines_df(spark, RANGE_LINES))
        .orderBy("line_no")
        .drop("line")
    )
    assert validated_rows[0] == (1, "ok", 167772416, 167772671, "Northland City, Net")
    assert validated_rows[-1] == (len(RANGE_LINES), "malformed", None, None, None)
    assert [status for _, status, *_ in validated_rows] == [
        *["ok"] * 3,
        *["overlap", "overlap", "inverted", "ok", "overlap"],
        *["ok"] * 3,
        *["malformed"] * 4,
    ]


@pytest.mark.parametrize("space_bits", [10, 20, 32])
def test_overlap_detection_matches_pairwise_comparison(spark, many_tasks, space_bits):
    rng = random.Random(space_bits)
    ranges = []
    for _ in range(400):
        boundary_starts = [end + rng.randrange(2) for _, end in ranges[-1:]]
        start = rng.choice([rng.randrange(2**space_bits), *boundary_starts])
        end = start + rng.randrange(2 ** rng.randrange(space_bits - 6))
        ranges.append((min(start, MAX_IPV4_ADDRESS), min(end, MAX_IPV4_ADDRESS)))
    ranges += [ranges[0]] * 200
    rng.shuffle(ranges)
    ranges += [(0, MAX_IPV4_ADDRESS), (MAX_IPV4_ADDRESS, MAX_IPV4_ADDRESS)]

    lines = [
        f"{IPv4Address(start)}\t{IPv4Address(end)}\tplace" for start, end in ranges
    ]
    expected = [
        (
            n + 1,
            (
                "overlap"
                if any(
                    prev_start <= end and start <= prev_end
                    for prev_start, prev_end in ranges[:n]
                )
                else "ok"
            ),
        )
        for n, (start, end) in enumerate(ranges)
    ]
    assert_rows_equal(
        validate_range_lines(create_numbered_lines_df(spark, lines)).select(
            "line_no", "status"
        ),
        expected,
    )


def test_range_lookup_matches_linear_scan(spark, join_mode):
    rng, ranges, start = random.Random(1), [], 0
    for n in range(300):
        start += rng.choice([0, 0, 1, 700])
        ranges.append(
            (
                start,
                start + rng.choice([0, 5, 255, 256, 70_000, 3_000_000]),
                f"place {n}",
            )
        )
        start = ranges[-1][1] + 1
    bounds = [bound for low, high, _ in ranges for bound in (low, high)]
    ip_numbers = [None, *(bound + offset for bound in bounds for offset in (-1, 0, 1))]

    index = RangeIndex(create_dataframe(spark, RANGE_SCHEMA, ranges))
    joined_df = index.attach(
        create_dataframe(spark, "number bigint", [(n,) for n in ip_numbers]),
        F.col("number"),
    )
    expected = [
        (
            n,
            *next(
                (r for r in ranges if n is not None and r[0] <= n <= r[1]), [None] * 3
            ),
        )
        for n in ip_numbers
    ]
    assert_rows_equal(joined_df, expected)
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (
        join_mode == "broadcast"
    )
    assert "NestedLoopJoin" not in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("ranges", "gaps"),
    [
        ([], [(0, MAX_IPV4_ADDRESS)]),
        ([(0, MAX_IPV4_ADDRESS)], []),
        ([(5, 9), (10, 10), (12, 20)], [(0, 4), (11, 11), (21, MAX_IPV4_ADDRESS)]),
        (
            [
                (0, 3),
                (9, MAX_IPV4_ADDRESS + 7),
                (MAX_IPV4_ADDRESS + 20, MAX_IPV4_ADDRESS + 30),
            ],
            [(4, 8)],
        ),
    ],
)
def test_gaps_cover_remaining_address_space(spark, many_tasks, ranges, gaps):
    assert_rows_equal(
        find_range_gaps(
            create_dataframe(spark, "start_num bigint, end_num bigint", ranges)
        ),
        gaps,
    )


def test_keeps_last_valid_record_per_board(spark):
    assert_rows_equal(
        parse_boards(create_numbered_lines_df(spark, BOARD_LINES)),
        [
            ("1", "First", "1"),
            ("2", '\u6c90 "x"', "2"),
            ("007", " padded ", None),
            ("5", None, None),
        ],
    )


def test_board_parser_requires_single_json_object_and_preserves_number_format(spark):
    lines = [
        '{"id":"1","name":"good \\" 2.50"}',
        '{"id":"1","name":"broken"}] junk',
        '{"id":"1","name":"broken"},{"id":"2"}]',
        '{"id":12345678.0,"name":-1e3,"rank":1.50}',
        '{"id":007}',
    ]
    expected = [("1", 'good " 2.50', None), ("12345678.0", "-1e3", "1.50")]
    assert_rows_equal(parse_boards(create_numbered_lines_df(spark, lines)), expected)


def test_board_join_compares_ids_as_strings_without_duplicating_rows(spark, join_mode):
    df = create_dataframe(
        spark, "board_id string", [("5",), ("5",), ("7",), ("007",), (None,)]
    )
    joined_df = build_board_lookup(create_numbered_lines_df(spark, BOARD_LINES)).attach(
        df
    )
    assert_rows_equal(joined_df.select("id"), [("5",), ("5",), ("007",)])


@pytest.mark.parametrize("catch_all", [[], [(99, "", "Other", False)]])
def test_first_matching_rule_sets_agent_family(spark, join_mode, catch_all):
    rules = [
        (7, "web/", "Web", False),
        (3, "Bot", "Robot", True),
        (5, "a.\xc9", "Odd", True),
        *catch_all,
    ]
    unmatched = ("Other", False) if catch_all else (None, None)
    expected = [
        ("WEB/1+robot", "Robot", True),
        ("x+Web/", "Web", False),
        ("A.\xc9", "Odd", True),
        ("a.\xe9", *unmatched),
        ("ax\xc9", *unmatched),
        (None, None, None),
    ]
    agents_df = create_dataframe(spark, "agent string", [row[:1] for row in expected])
    classified_df = with_agent_family(
        agents_df, create_dataframe(spark, SCHEMAS["agent_rules"], rules)
    )
    assert_rows_equal(classified_df, expected)
