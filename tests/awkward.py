"""A small edge-case dataset. All lines are synthetic, and many are intentionally malformed."""

import random

from tests.support import at, make_message, make_request_line, thread, make_url

_MALFORMED_LINES = [
    "",
    " ",
    "   ",
    "\t",
    "#Version: 1.0",
    "- Browser/1.9.2.13 -",
    "x 1234.1.1.1 y",
    "x 999.999.999.999 y",
    f"x {make_url('/thread-1')} /a.html y",
    f"x {make_url('/search.php?mod=forum')} {make_url('/search.php?mod=blog')} y",
    f"x\t{make_url('/home.php')}\x0by",
    f"{make_url('/home.php')} at the very start",
    f"at the very end {make_url('/home.php')}",
    'quotes " and \\ and \N{GRINNING FACE} ?srchfid=5&fid=7 10.0.0.9',
    make_request_line() + " ",
    " " + make_request_line(),
    make_request_line().replace(" GET", "  GET"),
    make_request_line().replace("00:00:00", "24:00:00"),
    make_request_line().replace("00:00:00", "23:59:60"),
    make_request_line().replace("00:00:00", "0:00:000"),
    make_request_line().replace("2024-03-11", "2023-02-29"),
    make_request_line().replace("2024-03-11", "0000-01-01"),
    make_request_line() + make_request_line(),
]

_EDGE_CASE_REQUESTS = [
    make_request_line(5, "-"),
    make_request_line(5, "2001:db8::1", agent="-"),
    make_request_line(5, "010.000.000.001", "/Home.php"),
    make_request_line(
        5, "10.1.1.300", status="-1", sent=3_000_000_000, millis="1234567890123"
    ),
    make_request_line(
        5,
        "300.0.0.1",
        status="\N{ARABIC-INDIC DIGIT THREE}",
        sent="-",
        millis=999_999_999_999,
    ),
    make_request_line(6, path=thread("1234567890123456789")),
    make_request_line(6, path=thread("007"), referrer=make_url(thread(7))),
    make_request_line(
        6,
        path=thread(8) + "x",
        referrer="HTTPS://\N{LATIN CAPITAL LETTER E WITH ACUTE}X.org:8/",
    ),
    make_request_line(
        6,
        path="/a.png",
        referrer="android-app://reader",
        agent="SomeBOT/2+(+http://b.example/)",
    ),
    make_request_line(-86400 * 9, "10.0.0.2", "/old.html"),
    # Falls in the daylight saving gap of the test session's time zone.
    make_request_line(-86400 + 9000, "10.0.0.2"),
    *(
        make_request_line(second, "10.0.0.3")
        for second in (0, 1800, 3601, 3540, 3599, 7200, 86399, 86400)
    ),
    *(
        make_request_line(
            n * 300 + n // 10, "10.0.0.8", "/member.php", method="POST", status=n % 3
        )
        for n in range(19)
    ),
]

_KEYWORDS = [
    "Spark++SQL+",
    "spark%20sql",
    "%e4%BD%a0",
    "\N{LATIN CAPITAL LETTER E WITH ACUTE}",
    "%EF%BF%BD",
    "%E4%BD",
    "%ED%A0%80",
    "100%",
    "%-1",
    "%2541",
    "a%2Bb",
    "+",
    "",
]

_PAGES = [
    "search.php?mod=blog",
    "search.php?mod=forum",
    "forum.php?mod=guide",
    "home.php",
    "home.php?x",
]

RANGE_LINES = [
    " 10.0.1.0\t10.0.1.255 \t Northland City, Net \textra",
    "10.0.0.0\t10.0.0.2\tNorthland",
    "10.0.0.3\t10.0.0.3\tSouthsea",
    "10.0.0.2\t10.0.0.4\toverlaps the two before",
    "10.0.0.4\t10.0.0.5\toverlaps only a rejected line",
    "10.0.0.9\t10.0.0.6\tinverted",
    "10.0.0.7\t10.0.0.8\tNorthland",
    "10.0.0.7\t10.0.0.8\tNorthland",
    "10.1.0.0\t10.200.0.0\t\tan empty location",
    "255.255.255.0\t400.0.0.0\tNowhere",
    "0.0.0.0\t0.0.0.0\tZero",
    "",
    "10.0.2.0\t10.0.2.9",
    "10.0.3.0\t10.0.3.9\t",
    "10.0.4\t10.0.4.9\tshort bound",
]

BOARD_LINES = [
    '{"id": "1", "name": "First", "rank": "1"}',
    '{"id": 2, "name": "\\u6c90 \\"x\\"", "rank": 2, "tags": ["a"]}',
    '{"id": "007", "name": " padded "}',
    '{"id": "5", "name": "Replaced", "rank": "3"}',
    '{"id": "5", "name": null}',
    '{"id": null, "name": "No id"}',
    '{"id": "3", "name": "Cut',
    '{"id": "4"} trailing text',
    '[{"id": "6"}]',
    "{'id': '7'}",
    "null",
    "",
]


def _generate_skewed_requests(rng, count, seconds):
    """Yield ``(second, line)`` pairs for a few clients, skewed so that one makes a third of the requests."""
    for _ in range(count):
        second = rng.choice(seconds)
        client_ip = rng.choice(
            ["10.0.0.1", f"10.0.0.{rng.randrange(12)}", f"10.0.1.{rng.randrange(6)}"]
        )
        path = rng.choice(
            ["/", "/search.php", "/forum.php", "/a.png", *map(thread, range(1, 6))]
        )
        referrer = rng.choice(
            [
                "-",
                make_url("/"),
                make_url(thread(rng.randrange(1, 7), rng.randrange(1, 3))),
                make_url(
                    f"/forum.php?fid={rng.choice(['1', '2', '3', '5', '7', '007'])}"
                ),
                make_url(f"/forum.php?sid={rng.randrange(400):x}"),
                make_url(f"/search.php?mod=forum&kw={rng.choice(_KEYWORDS)}#top"),
                make_url(f"/{rng.choice(_PAGES)}"),
            ]
        )
        request_fields = {
            "method": rng.choice(["GET", "GET", "POST"]),
            "status": rng.choice([0, 0, 5]),
            "millis": rng.randrange(50),
        }
        yield second, make_request_line(
            second, client_ip, path, referrer, **request_fields
        )


def make_edge_case_messages():
    """Build a feed with bursts, idle periods, late and early events, duplicates, offset gaps and malformed values."""
    rng = random.Random(2)
    seconds = [*range(40), *range(290, 345), *range(630, 650), *range(0, 6000, 311)]
    delays = [0, 0, 0, 0.5, 3, 3, 45, 600, 600.001, -0.001]
    arrivals = [
        (second + rng.choice(delays), line)
        for second, line in _generate_skewed_requests(rng, 900, seconds)
    ]
    arrivals += [(20, line) for line in [None, *_MALFORMED_LINES, *_EDGE_CASE_REQUESTS]]
    arrivals += [
        (second, make_request_line(0, f"10.0.{second % 2}.99"))
        for second in range(0, 6000, 301)
    ]
    arrivals += [
        (21, make_request_line(20) + line_ending)
        for line_ending in ("\r", "\r\r", "\n")
    ]
    arrivals += [
        (22, f"x {make_url('/thread-1')}{line_break}.html {make_url('/home.php')}\r")
        for line_break in "\r\n"
    ]
    messages = [
        make_message(
            offset * 3,
            arrival_second,
            line,
            rng.choice(["weblog", "weblog_mobile", "web"]),
            offset % 2,
        )
        for offset, (arrival_second, line) in enumerate(
            sorted(arrivals, key=lambda arrival: arrival[0])
        )
    ]
    return messages + rng.sample(messages, 120)


def make_edge_case_tables():
    rng = random.Random(1)
    seconds = [*range(60), *range(3570, 3630, 7), *range(-200_000, 100_000, 3000)]
    lines = [line for _, line in _generate_skewed_requests(rng, 700, seconds)]
    lines += [
        make_request_line(9, referrer=make_url(f"/search.php?kw={keywords}"))
        for keywords in _KEYWORDS
    ]
    lines += [*_MALFORMED_LINES, *_EDGE_CASE_REQUESTS, *lines[:40]]
    rng.shuffle(lines)
    file_names = ["ex240310.log", "ex240311.log", "odd name+50%=a/b:c.log"]
    text_lines = [
        "",
        "  ",
        " a  b  ",
        "a\tA a",
        "e\N{COMBINING ACUTE ACCENT} \N{IDEOGRAPHIC SPACE}",
        "a",
    ]
    return {
        "access_log": [
            (line_id, rng.choice(file_names), line)
            for line_id, line in enumerate(lines)
        ],
        "log_messages": make_edge_case_messages(),
        "socket_lines": [
            (line_id, at(line_id * 4), line)
            for line_id, line in enumerate(text_lines * 2)
        ],
        "ip_range_lines": list(enumerate(RANGE_LINES))[::-1],
        "ip_range_next_lines": list(
            enumerate(["10.0.0.2\t10.0.0.6\tNorthland", *RANGE_LINES[6:]])
        ),
        "board_lines": list(enumerate(BOARD_LINES))[::-1],
        "place_regions": [
            ("North", "North", True),
            ("Northland C", "City", False),
            ("So", "North", False),
        ],
        "agent_rules": [
            (9, "browser/", "Browser", False),
            (2, "bot/", "Robot", True),
            (5, ".*", "Nobody", True),
        ],
        "ip_verdicts": [
            (1, "10.0.0.1", False, at(0)),
            (2, "10.0.0.1", True, at(0)),
            (3, "10.0.0.1", None, at(9)),
            (4, "10.0.0.4", True, at(5)),
            (5, "10.0.0.4", False, at(1)),
            (6, "10.0.0.5", False, at(1)),
            (7, "10.9.9.9", True, at(1)),
        ],
    }
