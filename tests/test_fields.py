"""Tests for field extraction from raw log lines. Inputs are synthetic and most are deliberately malformed."""

from pyspark.sql import functions as F

from footfall.functions.fields import ip_to_long
from footfall.functions.rules import Rule, RuleList
from footfall.functions.text import ascii_lower, decode_form_value, words
from footfall.operators.lines import (
    classify,
    filter_lines,
    compute_and_drop_nulls,
    with_line_fields,
)
from footfall.plans.data_set import SITE, DataSet
from tests.support import log, get_physical_plan, make_url

FIELD_CASES = [
    ("#Version: 1.0", "ip", None),
    ("- Browser/1.9.2.13 - 10.0.0.1", "ip", "1.9.2.13"),
    ("x 1234.1.1.1 y", "ip", "234.1.1.1"),
    ("x 1.1234.1.1.12345 y", "ip", "234.1.1.123"),
    ("x 255.255.255.255 y", "ip_num", 4294967295),
    ("x 10.1.1.300 y", "ip_num", 167837996),
    ("x 010.0.0.08 y", "ip_num", 167772168),
    ("x http://a.example.com/p", "url", None),
    ("x http://a.example.com/p\r", "url", "http://a.example.com/p"),
    ("Bot+(+http://b.example.net/) -", "url", "http://b.example.net/)"),
    ("x HTTP://a.example.com/ y", "visit_type", "direct"),
    ("x https:// y", "visit_type", "inDirect"),
    ("", "visit_type", "direct"),
    (
        f"x {make_url('/thread-1-1-1.html?a=1.html')} y",
        "article_url",
        make_url("/thread-1-1-1.html"),
    ),
    (
        f"x {make_url('/thread-1')} /a.html y",
        "article_url",
        make_url("/thread-1 /a.html"),
    ),
    (f"x {make_url('/thread-1')}\n/a.html y", "article_url", None),
    (
        f"x={make_url('/thread-1.html')} {make_url('/thread-2.html')}",
        "article_url",
        make_url("/thread-2.html"),
    ),
    ("x https://forum.example.com/thread-1-1-1.html y", "article_url", None),
    ("x http://forumXexample.com/thread-1-1-1.html y", "article_url", None),
    ("x ?srchfid=5&fid=7 y", "board_id", "5"),
    ("x ?fid=&fid=007 y", "board_id", "007"),
    (f"x {make_url('/search.php?mod=blog&q=1')} y", "search_label", None),
    (
        f"x {make_url('/search.php?mod=forum')} {make_url('/search.php?mod=blog')} y",
        "search_label",
        "blog",
    ),
    (f"x {make_url('/home.php?mod=space&do=share')} y", "nav_label", "space"),
    (f"x\n{make_url('/home.php')}\r", "nav_label", "home"),
    (f"{make_url('/home.php')} y", "nav_label", None),
]


def evaluate_column(spark, column, lines):
    return [row[0] for row in log(spark, lines).select(column).collect()]


def test_extracts_first_match_for_each_field(spark):
    lines_df = log(spark, [line for line, _, _ in FIELD_CASES])
    parsed_rows = (
        with_line_fields(lines_df, SITE)
        .withColumn("ip_num", ip_to_long("ip"))
        .collect()
    )
    assert [
        (row.line, field, row[field])
        for row, (_, field, _) in zip(parsed_rows, FIELD_CASES)
    ] == FIELD_CASES


def test_article_url_extraction_uses_configured_site(spark):
    lines_df = log(spark, ["x https://a+b.example/thread-1.html y"])
    assert (
        with_line_fields(lines_df, "https://a+b.example/").first().article_url
        is not None
    )
    assert with_line_fields(lines_df, SITE).first().article_url is None


def test_classify_uses_first_matching_rule(spark):
    def get_labels(rules):
        return [
            row.label
            for row in classify(
                log(spark, ["b a", "b", "c"]), RuleList(rules)
            ).collect()
        ]

    rules = [Rule("first", "a"), Rule("second", "b")]
    assert get_labels(rules) == ["first", "second", None]
    assert get_labels(rules[::-1]) == ["second", "second", None]
    assert get_labels([]) == [None] * 3


def test_filters_drop_empty_lines_and_rows_with_missing_fields(spark):
    parsed_df = with_line_fields(
        log(spark, ["", " ", "1.2.3.4", "1.2.3.4 fid=1"]), SITE
    )
    assert filter_lines(parsed_df).count() == 4
    assert filter_lines(parsed_df, drop_empty=True).count() == 3
    assert filter_lines(parsed_df, required=["ip", "board_id"]).count() == 1


def test_compute_and_drop_nulls_evaluates_regex_once(spark, small_data):
    lines_df = DataSet(spark, small_data).lines()
    result_df = compute_and_drop_nulls(
        lines_df, digits=F.regexp_extract("line", "[0-9]+", 0).try_cast("long")
    )
    assert get_physical_plan(result_df.select("digits")).count("regexp_extract") == 1


def test_words_keep_leading_but_not_trailing_empty_tokens(spark):
    lines = [" a  b  ", "", "  ", "a\tb"]
    assert evaluate_column(spark, words("line"), lines) == [
        ["", "a", "", "b"],
        [""],
        [],
        ["a\tb"],
    ]


def test_only_ascii_letters_are_lowercased(spark):
    assert evaluate_column(spark, ascii_lower("line"), ["A\xc9z"]) == ["a\xc9z"]


def test_form_values_are_decoded_once_or_null_if_invalid(spark):
    cases = {
        "a+b%2Bc": "a b+c",
        "%2541": "%41",
        "%e4%BD%a0": "\u4f60",
        "%EF%BF%BD": "\N{REPLACEMENT CHARACTER}",
        "%E4%BD": None,
        "%C0%80": None,
        "5%": None,
        "%+1": None,
    }
    assert evaluate_column(spark, decode_form_value("line"), list(cases)) == list(
        cases.values()
    )
