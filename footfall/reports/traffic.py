"""Standard traffic reports.

Each report takes ``hits``: rows with the required line fields (see
:func:`footfall.operators.lines.with_line_fields`) and ``num``, the number of lines a row represents.
Hits can therefore be individual lines or pre-aggregated counts. ``by`` lists extra grouping columns,
such as a time interval; the report is computed separately for each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.boards import BoardLookup
from footfall.operators.lines import filter_lines
from footfall.operators.ordering import with_exclusive_prefix_sum
from footfall.operators.ranges import RANGE_COLUMNS, RangeIndex
from footfall.operators.ranking import top_k, sum_counts_by, with_rate

TOP_ARTICLES = 50
TOP_ADDRESSES = 10
URLS_PER_CHUNK = 1000

_STRIDE = 10_000


def pv_by_ip(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count lines per client IP. Lines without an IP are counted under null."""
    return sum_counts_by(hits, *by, "ip")


def location_share(
    hits: DataFrame, ranges: RangeIndex, by: Sequence[str] = ()
) -> DataFrame:
    """Return each IP range's line count and share of all lines. Each IP is looked up only once.

    Lines without an IP and lines that match no range each get their own row, so rates sum to 1.
    """
    geolocated_counts = ranges.locate(pv_by_ip(hits, by))
    return with_rate(
        sum_counts_by(geolocated_counts, *by, "ip_status", *RANGE_COLUMNS), by
    )


def top_articles(
    hits: DataFrame, k: int = TOP_ARTICLES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` article URLs by line count, breaking ties by URL."""
    return top_k(
        _count_by_field(hits, "article_url", "url", by), k, [F.desc("num"), "url"], by
    )


def board_pv(hits: DataFrame, boards: BoardLookup, by: Sequence[str] = ()) -> DataFrame:
    """Count lines per known board, with ``sort_no`` ranking boards from least to most visited."""
    board_counts = boards.attach(sum_counts_by(hits, *by, "board_id"))
    # The join leaves at most one row per board, so the sort cost does not grow with log size.
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("num", "id"))
    return board_counts.select(
        *by, "id", "name", "rank", "num", row_number.cast("long").alias("sort_no")
    )


def search_usage(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count lines per search type."""
    return _count_by_field(hits, "search_label", "search", by)


def nav_usage(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count lines per navigation entry."""
    return _count_by_field(hits, "nav_label", "type", by)


def direct_vs_indirect(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count lines for direct and referral traffic."""
    return _count_by_field(hits, "visit_type", "type", by)


def suspicious_ips(
    hits: DataFrame, k: int = TOP_ADDRESSES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` IPs by non-empty line count. The null IP is included and sorts last in a tie."""
    ip_counts = pv_by_ip(filter_lines(hits, drop_empty=True), by)
    return top_k(ip_counts, k, [F.desc("num"), F.asc_nulls_last("ip")], by)


def url_lists_by_ip(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect a sorted URL list per IP, with one entry per line and null for lines without a URL.

    Each list is a single array value, so this is best suited to short intervals; see :func:`urls_by_ip`.
    """
    return sum_counts_by(hits, *by, "ip", "url").groupBy(*by, "ip").agg(_url_list())


def urls_by_ip(
    hits: DataFrame, size: int = URLS_PER_CHUNK, by: Sequence[str] = ()
) -> DataFrame:
    """Return the same lists as :func:`url_lists_by_ip`, split into numbered chunks of ``size`` URLs.

    Duplicate URLs are shuffled as counts, and the chunks of a high-traffic IP are built in separate tasks.
    """
    url_counts = sum_counts_by(hits, *by, "ip", "url")
    url_counts = with_exclusive_prefix_sum(
        url_counts, [*by, "ip"], ["url"], F.col("num"), "start"
    )
    # One URL may span millions of chunks, so generate chunk numbers in strides distributed across tasks.
    last_chunk = f"(start + num - 1) div {size}"
    url_counts = url_counts.selectExpr(
        "*", f"explode(sequence(start div {size}, {last_chunk}, {_STRIDE})) AS base"
    )
    url_counts = url_counts.repartition(*by, "ip", "base")
    url_chunks = url_counts.selectExpr(
        "*",
        f"explode(sequence(base, least(base + {_STRIDE - 1}, {last_chunk}))) AS chunk_no",
    )
    count_in_chunk = F.expr(
        f"least(start + num, (chunk_no + 1) * {size}) - greatest(start, chunk_no * {size})"
    )
    return (
        url_chunks.withColumn("num", count_in_chunk)
        .groupBy(*by, "ip", "chunk_no")
        .agg(_url_list())
    )


def word_count(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count occurrences of each token. ``hits`` must have a ``word`` column."""
    return sum_counts_by(hits, *by, "word")


def _count_by_field(
    hits: DataFrame, field: str, alias: str, by: Sequence[str]
) -> DataFrame:
    return sum_counts_by(
        filter_lines(hits, required=[field]), *by, F.col(field).alias(alias)
    )


def _url_list() -> Column:
    sorted_url_counts = "sort_array(collect_list(struct(url, num)))"
    return F.expr(
        f"flatten(transform({sorted_url_counts}, run -> array_repeat(run.url, int(run.num)))) AS urls"
    )
