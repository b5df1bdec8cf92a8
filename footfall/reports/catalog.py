"""Catalog of the standard reports, with their dimensions, output collections and storage layouts.

The batch and streaming jobs both use this catalog in two steps. :func:`count_by_grouping_sets`
scans the log once and computes the counts for all selected reports. :meth:`Report.finish` then
builds each report from those counts, which are additive across batches.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import words
from footfall.operators.boards import BoardLookup
from footfall.operators.lines import with_computed_columns, with_line_fields
from footfall.operators.ranges import RangeIndex
from footfall.reports import traffic
from footfall.storage.scratch import checkpoint

_MEASURE_TYPES = {"num": "bigint", "rate": "double"}


class StorageLayout(Enum):
    """How a report is stored: with its typed columns, or as two string columns.

    ``SHORT_STRINGS`` differs from ``STRINGS`` only in formatting rates with 32-bit float precision.
    """

    TYPED = "typed"
    STRINGS = "strings"
    SHORT_STRINGS = "short-strings"


@dataclass(frozen=True)
class ReportContext:
    """Report settings and lookup tables. A lookup table may be omitted if no selected report uses it."""

    site: str
    ranges: RangeIndex | None = None
    boards: BoardLookup | None = None
    top_articles: int = traffic.TOP_ARTICLES
    top_addresses: int = traffic.TOP_ADDRESSES


@dataclass(frozen=True)
class Report:
    """Definition of a standard report.

    ``facet`` is its grouping set, ``columns`` maps its output columns to data types, and ``identity``
    is its unique key. ``strings`` maps each column of the string layout to a SQL expression.
    """

    name: str
    collection: str
    facet: tuple[str, ...]
    build: Callable[[DataFrame, ReportContext, Sequence[str]], DataFrame]
    columns: Mapping[str, str]
    identity: tuple[str, ...]
    strings: Mapping[str, str]
    side_table: str | None = None
    intervals_only: bool = False

    def finish(
        self, counts: DataFrame, context: ReportContext, by: Sequence[str] = ()
    ) -> DataFrame:
        """Build the report for each ``by`` group from the output of :func:`count_by_grouping_sets`."""
        hits = counts.filter(F.col("facet") == _grouping_set_name(self.facet))
        return self.build(hits, context, by).select(*by, *self.columns)

    def stored_columns(self, layout: StorageLayout) -> list[Column]:
        """Return the column expressions that project the report to ``layout``."""
        if layout is StorageLayout.TYPED:
            return [F.col(name) for name in self.columns]
        overrides = (
            {"rate": "string(float(rate))"}
            if layout is StorageLayout.SHORT_STRINGS
            else {}
        )
        return [
            F.expr(overrides.get(name, sql)).alias(name)
            for name, sql in self.strings.items()
        ]

    def as_items(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Convert string-layout rows to the common ``(collection, item, num, rate)`` schema."""
        item_column = next(name for name in self.strings if name not in _MEASURE_TYPES)
        measures = [
            (F.col(name) if name in self.strings else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in _MEASURE_TYPES.items()
        ]
        collection = F.lit(self.collection).alias("collection")
        return df.select(*by, collection, F.col(item_column).alias("item"), *measures)

    def schema(self, layout: StorageLayout) -> str:
        """Return the DDL schema string for ``layout``."""
        columns = (
            self.columns
            if layout is StorageLayout.TYPED
            else dict.fromkeys(self.strings, "string")
        )
        return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


_IP_DIMENSIONS = ("ip", "is_empty")
_WORD_DIMENSIONS = ("word",)

# Do not change the collection names or string layouts: dashboards depend on them.
_REPORTS = [
    Report(
        name="pv_by_ip",
        collection="pv_1",
        facet=_IP_DIMENSIONS,
        build=lambda hits, context, by: traffic.pv_by_ip(hits, by),
        columns={"ip": "string", "num": "bigint"},
        identity=("ip",),
        strings={"ip": "coalesce(ip, '')", "num": "string(num)"},
    ),
    Report(
        name="location_share",
        collection="IP_rate_2",
        facet=_IP_DIMENSIONS,
        build=lambda hits, context, by: traffic.location_share(
            hits, context.ranges, by
        ),
        columns={
            "ip_status": "string",
            "start_num": "bigint",
            "end_num": "bigint",
            "location": "string",
            "num": "bigint",
            "rate": "double",
        },
        identity=("ip_status", "start_num"),
        strings={
            "loc": """CASE ip_status WHEN 'no_ip' THEN 'None' WHEN 'unmatched' THEN 'unmatched'
                      ELSE format_string('(%s,%s,%s)', start_num, end_num, location) END""",
            "rate": "string(rate)",
        },
        side_table="ranges",
    ),
    Report(
        name="top_articles",
        collection="Top50_3",
        facet=("article_url",),
        build=lambda hits, context, by: traffic.top_articles(
            hits, context.top_articles, by
        ),
        columns={"url": "string", "num": "bigint", "rank_no": "bigint"},
        identity=("rank_no",),
        strings={"num": "string(num)", "url": "url"},
    ),
    Report(
        name="board_pv",
        collection="module_pv_4",
        facet=("board_id",),
        build=lambda hits, context, by: traffic.board_pv(hits, context.boards, by),
        columns={
            "id": "string",
            "name": "string",
            "rank": "string",
            "num": "bigint",
            "sort_no": "bigint",
        },
        identity=("id",),
        strings={
            "num": "string(num)",
            "type": "format_string('[%s,%s,%s]', id, name, rank)",
        },
        side_table="boards",
    ),
    Report(
        name="search_usage",
        collection="search_use_num_5",
        facet=("search_label",),
        build=lambda hits, context, by: traffic.search_usage(hits, by),
        columns={"search": "string", "num": "bigint"},
        identity=("search",),
        strings={"search": "search", "num": "string(num)"},
    ),
    Report(
        name="nav_usage",
        collection="navi_6",
        facet=("nav_label",),
        build=lambda hits, context, by: traffic.nav_usage(hits, by),
        columns={"type": "string", "num": "bigint"},
        identity=("type",),
        strings={"type": "type", "num": "string(num)"},
    ),
    Report(
        name="direct_vs_indirect",
        collection="direct_or_indirect_7",
        facet=("visit_type",),
        build=lambda hits, context, by: traffic.direct_vs_indirect(hits, by),
        columns={"type": "string", "num": "bigint"},
        identity=("type",),
        strings={"type": "type", "num": "string(num)"},
    ),
    Report(
        name="suspicious_ips",
        collection="danger_IP_8",
        facet=_IP_DIMENSIONS,
        build=lambda hits, context, by: traffic.suspicious_ips(
            hits, context.top_addresses, by
        ),
        columns={"rank_no": "bigint", "ip": "string", "num": "bigint"},
        identity=("rank_no",),
        strings={
            "num": "string(num)",
            "ip": "coalesce(concat('Some(', ip, ')'), 'None')",
        },
    ),
    Report(
        name="urls_by_ip",
        collection="urls_by_ip",
        facet=("ip", "url"),
        build=lambda hits, context, by: traffic.urls_by_ip(hits, by=by),
        columns={"ip": "string", "chunk_no": "bigint", "urls": "array<string>"},
        identity=("ip", "chunk_no"),
        strings={
            "ip": "coalesce(ip, '')",
            "chunk_no": "string(chunk_no)",
            "urls": "to_json(urls)",
        },
    ),
    Report(
        name="url_lists_by_ip",
        collection="url_lists_by_ip",
        facet=("ip", "url"),
        build=lambda hits, context, by: traffic.url_lists_by_ip(hits, by),
        columns={"ip": "string", "urls": "array<string>"},
        identity=("ip",),
        strings={"ip": "coalesce(ip, '')", "urls": "to_json(urls)"},
        intervals_only=True,
    ),
    Report(
        name="word_count",
        collection="word_count",
        facet=_WORD_DIMENSIONS,
        build=lambda hits, context, by: traffic.word_count(hits, by),
        columns={"word": "string", "num": "bigint"},
        identity=("word",),
        strings={"word": "word", "num": "string(num)"},
    ),
]
REPORTS = {report.name: report for report in _REPORTS}

CONTENT_REPORTS = (
    "location_share",
    "top_articles",
    "board_pv",
    "search_usage",
    "nav_usage",
)
VISITOR_REPORTS = ("pv_by_ip", "direct_vs_indirect", "suspicious_ips")


def resolve_reports(
    names: Sequence[str], context: ReportContext | None = None
) -> list[Report]:
    """Look up reports by name. Raise on an unknown name or, given a context, on a missing lookup table."""
    unknown_names = [name for name in names if name not in REPORTS]
    if unknown_names or not names:
        raise ValueError(
            f"choose reports among {', '.join(REPORTS)}; got {list(names)}"
        )
    reports = [REPORTS[name] for name in dict.fromkeys(names)]
    for report in reports:
        if (
            context
            and report.side_table
            and getattr(context, report.side_table) is None
        ):
            raise ValueError(f"report {report.name} needs the {report.side_table}")
    return reports


def validate_archive_reports(reports: list[Report]) -> list[Report]:
    """Return ``reports``, raising if any has a row size that grows with the size of the archive."""
    if unbounded := [report.name for report in reports if report.intervals_only]:
        raise ValueError(
            f"{', '.join(unbounded)} suits only the intervals of a live feed"
        )
    return reports


def count_by_grouping_sets(
    lines: DataFrame, reports: Sequence[Report], site: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``lines`` by every report's grouping set in one pass and one pre-aggregated shuffle.

    The result has the ``by`` columns, all dimension columns, ``num``, and ``facet``, which names
    the row's grouping set. Dimensions outside that grouping set are null.
    """
    grouping_sets = {report.facet for report in reports}
    line_sets = sorted(grouping_sets - {_WORD_DIMENSIONS})
    word_sets = sorted(grouping_sets & {_WORD_DIMENSIONS})
    counts_by_grain = [
        _count(_with_dimension_columns(lines, grain_sets[0], site), grain_sets, by)
        for grain_sets in (line_sets, word_sets)
        if grain_sets
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), counts_by_grain
    )


def compute_reports(
    lines: DataFrame, names: Sequence[str], context: ReportContext
) -> dict[str, DataFrame]:
    """Compute the named reports in one scan of ``lines``, any DataFrame with a ``line`` column.

    A single report is evaluated lazily. For multiple reports, the shared counts are checkpointed eagerly.
    """
    reports = validate_archive_reports(resolve_reports(names, context))
    if len(reports) > 1:
        counts = checkpoint(count_by_grouping_sets(lines, reports, context.site))
    else:
        counts = _unaggregated_hits(lines, reports[0].facet, context.site)
    return {report.name: report.finish(counts, context) for report in reports}


def _unaggregated_hits(
    lines: DataFrame, grouping_set: tuple[str, ...], site: str
) -> DataFrame:
    """Return unaggregated rows in the :func:`count_by_grouping_sets` schema, avoiding an extra shuffle."""
    with_dimensions = _with_dimension_columns(lines, grouping_set, site)
    hits = with_computed_columns(with_dimensions, hit=F.struct(*grouping_set)).select(
        "hit.*"
    )
    return hits.withColumns(
        {"num": F.lit(1), "facet": F.lit(_grouping_set_name(grouping_set))}
    )


def _with_dimension_columns(
    lines: DataFrame, grouping_set: tuple[str, ...], site: str
) -> DataFrame:
    if grouping_set == _WORD_DIMENSIONS:
        return lines.withColumn("word", F.explode(words("line")))
    return with_line_fields(lines, site)


def _count(
    df: DataFrame, grouping_sets: Sequence[tuple[str, ...]], by: Sequence[str]
) -> DataFrame:
    dimensions = sorted({dim for grouping_set in grouping_sets for dim in grouping_set})
    row_count = F.count("*").alias("num")
    if len(grouping_sets) == 1:
        return df.groupBy(*by, *dimensions).agg(
            row_count, F.lit(_grouping_set_name(dimensions)).alias("facet")
        )
    set_name = F.concat_ws(
        "+", *(F.when(F.grouping(dim) == 0, dim) for dim in dimensions)
    )
    grouped = df.groupingSets(
        [[*by, *grouping_set] for grouping_set in grouping_sets], *by, *dimensions
    )
    # Only the per-IP reports count rows with null keys. Catalyst filters out the others before aggregating.
    is_grouped_by_ip = F.grouping("ip") == 0 if "ip" in dimensions else F.lit(False)
    should_count = reduce(or_, map(F.isnotnull, dimensions), is_grouped_by_ip).alias(
        "counted"
    )
    return (
        grouped.agg(row_count, set_name.alias("facet"), should_count)
        .filter("counted")
        .drop("counted")
    )


def _grouping_set_name(dimensions: Sequence[str]) -> str:
    return "+".join(sorted(dimensions))
