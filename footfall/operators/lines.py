"""Field extraction, classification and filtering for raw log lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import fields
from footfall.functions.rules import (
    NAVIGATION_PAGES,
    SEARCH_PAGES,
    RuleList,
    first_matching_label,
    build_page_rules,
)
from footfall.operators.ranking import count_by


def with_line_fields(lines: DataFrame, site: str) -> DataFrame:
    """Add the columns that the traffic reports group by. Unused columns are pruned by the optimizer."""
    parsed = lines.withColumns(
        {
            "ip": fields.extract_ip("line"),
            "url": fields.extract_url("line"),
            "article_url": fields.extract_article_url("line", site),
            "board_id": fields.extract_board_id("line"),
            "visit_type": fields.visit_type("line"),
            "is_empty": F.col("line") == "",
        }
    )
    parsed = classify(parsed, build_page_rules(site, SEARCH_PAGES), "search_label")
    return classify(parsed, build_page_rules(site, NAVIGATION_PAGES), "nav_label")


def classify(
    lines: DataFrame, rules: RuleList, output_column: str = "label"
) -> DataFrame:
    """Add the label of the first matching rule to each line, or null if no rule matches."""
    return lines.withColumn(output_column, first_matching_label("line", rules))


def filter_lines(
    df: DataFrame, drop_empty: bool = False, required: Sequence[str] = ()
) -> DataFrame:
    """Drop :func:`with_line_fields` rows with a null ``required`` field and, if ``drop_empty``, empty lines."""
    df = df.filter("NOT is_empty") if drop_empty else df
    return df.dropna(subset=list(required)) if required else df


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns used by a later filter or join, evaluating each once per row.

    Catalyst inlines a projected expression into every filter that references it, which would evaluate a
    regular expression several times. Wrapping the expressions in a generator prevents this.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def compute_and_drop_nulls(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and drop rows where any of them is null."""
    return with_computed_columns(df, **columns).dropna(subset=list(columns))


def count_lines_by_ip(lines: DataFrame) -> DataFrame:
    """Return line counts as ``(ip, num)``. Lines without an IP address are counted under null."""
    return count_by(lines.withColumn("ip", fields.extract_ip("line")), "ip")
