"""Content reports: top articles, trending and related threads, search terms and frequent board sets."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.fields import (
    extract_article_url,
    extract_board_id,
    extract_ip,
    extract_first_match,
)
from footfall.functions.text import ascii_lower, decode_form_value
from footfall.operators.boards import BoardLookup
from footfall.operators.lines import compute_and_drop_nulls
from footfall.operators.ranking import top_k
from footfall.operators.requests import prefilter_by_substring, filter_thread_reads
from footfall.operators.sessions import (
    SESSION_TIMEOUT_SECONDS,
    with_previous_in_session,
)
from footfall.reports.audience import count_visitors
from footfall.reports.traffic import TOP_ARTICLES
from footfall.storage.scratch import checkpoint_with_metrics

TRENDING_THREADS = 10
RELATED_THREADS = 5


def daily_top_articles(
    requests: DataFrame, site: str, k: int = TOP_ARTICLES
) -> DataFrame:
    """Return the ``k`` most requested article URLs per day, with their visitor counts."""
    articles = compute_and_drop_nulls(
        prefilter_by_substring(requests, f"{site}thread"),
        url=extract_article_url("line", site),
    )
    counts = articles.groupBy("day", "url").agg(
        F.count("*").alias("num"), count_visitors()
    )
    return top_k(counts, k, [F.desc("num"), "url"], ["day"])


def trending_threads(requests: DataFrame, k: int = TRENDING_THREADS) -> DataFrame:
    """Return the top ``k`` threads per day by increase in readers over the previous calendar day."""
    daily_readers = filter_thread_reads(requests).groupBy("day", "thread_id")
    daily_readers = daily_readers.agg(F.count_distinct("client").alias("readers"))
    previous_day_window = (
        Window.partitionBy("thread_id").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    with_previous = daily_readers.withColumn(
        "previous_readers",
        F.coalesce(F.sum("readers").over(previous_day_window), F.lit(0)),
    )
    trending = with_previous.selectExpr(
        "*", "readers - previous_readers AS gain"
    ).filter("gain > 0")
    return top_k(trending, k, [F.desc("gain"), "thread_id"], ["day"])


def related_threads(
    requests: DataFrame,
    k: int = RELATED_THREADS,
    idle_seconds: int = SESSION_TIMEOUT_SECONDS,
) -> DataFrame:
    """For each thread, return the top ``k`` others by readers who open them next within ``idle_seconds``.

    Requests in the same second are ordered by ``line_id``.
    """
    reads = filter_thread_reads(requests).select(
        "client", "second", "line_id", "thread_id"
    )
    thread_changes = with_previous_in_session(
        reads, ["thread_id"], idle_seconds
    ).filter("previous.thread_id != thread_id")
    transitions = thread_changes.selectExpr(
        "client", "previous.thread_id AS thread_id", "thread_id AS next_thread_id"
    )
    counts = transitions.groupBy("thread_id", "next_thread_id").agg(
        F.count_distinct("client").alias("readers")
    )
    return top_k(counts, k, [F.desc("readers"), "next_thread_id"], ["thread_id"])


def search_terms(requests: DataFrame, site: str) -> DataFrame:
    """Count requests and visitors per search term, decoded from the search URL's ``kw`` parameter.

    Terms are normalized by lowercasing ASCII letters and by collapsing and trimming spaces. Terms
    that cannot be decoded are skipped.
    """
    searches = prefilter_by_substring(requests, "kw=").filter(
        F.col("referrer").startswith(f"{site}search.php?")
    )
    searches = compute_and_drop_nulls(
        searches, keywords=extract_first_match("referrer", "[?&]kw=([^&#]*)", 1)
    )
    normalized_term = F.trim(
        F.regexp_replace(ascii_lower(decode_form_value("keywords")), " +", " ")
    )
    terms = compute_and_drop_nulls(searches, term=F.nullif(normalized_term, F.lit("")))
    return terms.groupBy("term").agg(F.count("*").alias("num"), count_visitors())


def distinct_board_visits(lines: DataFrame, boards: BoardLookup) -> DataFrame:
    """Return the distinct ``(ip, id)`` pairs from log lines that contain both an IP and a known board."""
    visits = compute_and_drop_nulls(
        compute_and_drop_nulls(lines, board_id=extract_board_id("line")),
        ip=extract_ip("line"),
    )
    return boards.attach(visits.select("ip", "board_id").distinct()).select("ip", "id")


def frequent_board_sets(
    lines: DataFrame,
    boards: BoardLookup,
    support_denominator: int = 500,
    min_visitors: int = 5,
) -> DataFrame:
    """Mine frequent itemsets of visited boards with parallel FP-growth.

    An itemset needs a support of at least ``1 / support_denominator`` among board visitors, and at
    least ``min_visitors`` visitors. A basket holds each known board at most once, so the board table
    bounds its size.
    """
    baskets = (
        distinct_board_visits(lines, boards)
        .groupBy("ip")
        .agg(F.collect_list("id").alias("items"))
    )
    baskets, metrics = checkpoint_with_metrics(
        baskets.select("items"), baskets=F.count("*")
    )
    min_count = max(-(-metrics["baskets"] // support_denominator), min_visitors)
    if metrics["baskets"] < min_count:
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("long"))
    else:
        # FPGrowth's threshold is ceil(minSupport * baskets); subtract 0.5 to guard against floating-point error.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / metrics["baskets"])
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("board_ids"),
        F.size("items").cast("long").alias("set_size"),
        F.col("freq").alias("visitors"),
    )
