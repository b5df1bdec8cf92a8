"""Content, site search and navigation queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql
from footfall.plans.data_set import SITE, DataSet
from footfall.reports import content, navigation


def daily_top_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 most visited article URLs per day."""
    return content.daily_top_articles(DataSet(spark, sf_dir).requests(), SITE)


DAILY_TOP_ARTICLES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY day ORDER BY num DESC, url) AS rank_no
FROM (SELECT day, {sql.ARTICLE_URL} AS url, count(*) AS num, count(DISTINCT client) AS visitors
      FROM {sql.REQUESTS} WHERE url IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 50"""


def trending_threads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top 10 threads by day-over-day gain in readers."""
    return content.trending_threads(DataSet(spark, sf_dir).requests())


TRENDING_THREADS_SQL = f"""
WITH days AS (
    SELECT day, thread_id, count(DISTINCT client) AS readers FROM {sql.THREAD_READS} GROUP BY ALL)
SELECT today.*, coalesce(yesterday.readers, 0) AS previous_readers,
       today.readers - previous_readers AS gain,
       row_number() OVER (PARTITION BY today.day ORDER BY gain DESC, today.thread_id) AS rank_no
FROM days today LEFT JOIN days yesterday
  ON yesterday.thread_id = today.thread_id AND yesterday.day = today.day - 1
WHERE gain > 0 QUALIFY rank_no <= 10"""


def related_threads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each thread, return the five threads that its readers most often open next."""
    return content.related_threads(DataSet(spark, sf_dir).requests())


RELATED_THREADS_SQL = f"""
WITH steps AS (
    SELECT client, thread_id, lead(thread_id) OVER history AS next_thread_id,
           lead(second) OVER history - second AS pause
    FROM {sql.THREAD_READS} WINDOW history AS (PARTITION BY client ORDER BY second, line_id))
SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY readers DESC, next_thread_id) AS rank_no
FROM (SELECT thread_id, next_thread_id, count(DISTINCT client) AS readers
      FROM steps WHERE thread_id != next_thread_id AND pause <= 1800 GROUP BY ALL)
QUALIFY rank_no <= 5"""


def search_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests and visitors per site search term."""
    return content.search_terms(DataSet(spark, sf_dir).requests(), SITE)


SEARCH_TERMS_SQL = f"""
WITH decoded AS (
    SELECT client, regexp_extract(referrer, '[?&]kw=([^&#]*)', 1) AS keywords,
           TRY(url_decode(replace(keywords, '+', ' '))) AS text
    FROM {sql.REQUESTS}
    WHERE starts_with(referrer, '{SITE}search.php?')
      AND regexp_full_match(keywords, '([^%]|%[0-9A-Fa-f]{{2}})*'))
SELECT trim(regexp_replace({sql.ascii_lower("text")}, ' +', ' ', 'g'), ' ') AS term,
       count(*) AS num, count(DISTINCT client) AS visitors
FROM decoded WHERE term != '' GROUP BY ALL"""


def frequent_board_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets of boards used by the same visitors."""
    dataset = DataSet(spark, sf_dir)
    return content.frequent_board_sets(dataset.lines(), dataset.board_index())


FREQUENT_BOARD_SETS_SQL = f"""
WITH RECURSIVE baskets AS (
    SELECT DISTINCT {sql.IP} AS ip, id FROM access_log JOIN {sql.BOARDS} ON id = {sql.BOARD_ID}
    WHERE ip IS NOT NULL),
holders AS (
    SELECT DISTINCT ip, []::VARCHAR[] AS ids FROM baskets
    UNION ALL
    SELECT ip, list_append(ids, id) FROM holders JOIN baskets USING (ip)
    WHERE id > coalesce(ids[-1], '')
    QUALIFY count(*) OVER (PARTITION BY ids, id)
        >= greatest((SELECT count(DISTINCT ip) FROM baskets) / 500, 5))
SELECT array_to_string(ids, ',') AS board_ids, len(ids) AS set_size, count(*) AS visitors
FROM holders WHERE len(ids) > 0 GROUP BY ids"""


def thread_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute PageRank over the graph of reader transitions between threads."""
    return navigation.thread_pagerank(DataSet(spark, sf_dir).requests(), SITE)


THREAD_PAGERANK_SQL = f"""
WITH RECURSIVE moves AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS outgoing FROM {sql.THREAD_TRANSITIONS}),
threads AS (
    SELECT thread_id, count(*) OVER () AS n
    FROM (SELECT src AS thread_id FROM moves UNION SELECT dst FROM moves)),
ranks AS (
    SELECT 0 AS step, thread_id, n, 1 / n AS score FROM threads
    UNION ALL
    SELECT step + 1, thread_id, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(
               sum(score) FILTER (thread_id NOT IN (SELECT src FROM moves)) OVER (), 0) / n)
    FROM ranks LEFT JOIN (
        SELECT dst, sum(score / outgoing) AS received
        FROM moves JOIN ranks ON src = thread_id GROUP BY dst) ON dst = thread_id
    WHERE step < 20)
SELECT thread_id, score FROM ranks WHERE step = 20"""


def click_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minimum clicks from the home page to each page, using links that visitors followed."""
    return navigation.click_depth(DataSet(spark, sf_dir).requests(), SITE)


CLICK_DEPTH_SQL = rf"""
WITH RECURSIVE links AS (
    SELECT DISTINCT regexp_extract(referrer, '^http://forum\.example\.com(/[^?#]*)', 1) AS src,
           path AS dst
    FROM {sql.REQUESTS} WHERE is_page),
reached(path, depth, parent) USING KEY (path) AS (
    SELECT '/', 0::BIGINT, NULL::VARCHAR
    UNION ALL
    SELECT dst, min(depth) + 1, min(src) FROM reached JOIN links ON src = path
    WHERE dst NOT IN (SELECT path FROM recurring.reached) GROUP BY dst)
FROM reached"""


def thread_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect topic communities in the graph of reader transitions between threads."""
    return navigation.thread_communities(DataSet(spark, sf_dir).requests(), SITE)
