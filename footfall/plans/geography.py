"""Queries that break down forum traffic by geographic location."""

from pyspark.sql import DataFrame, SparkSession

from footfall.concurrency import run_concurrently
from footfall.plans import sql
from footfall.plans.data_set import SITE, DataSet
from footfall.reports import geography

_LOCATED_LINES = sql.with_location("access_log")


def region_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute traffic share by region and by domestic or foreign origin."""
    dataset = DataSet(spark, sf_dir)
    return geography.region_share(
        dataset.lines(), dataset.ranges(), dataset.table("place_regions")
    )


REGION_SHARE_SQL = f"""
WITH placed AS (
    SELECT CASE domestic WHEN true THEN 'domestic' WHEN false THEN 'foreign' ELSE 'unknown' END AS scope,
           region_name
    FROM {_LOCATED_LINES} LEFT JOIN place_regions ON starts_with(location, place_prefix)
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY length(place_prefix) DESC) = 1)
SELECT *, num / sum(num) OVER () AS rate,
       sum(num) OVER (PARTITION BY scope) / sum(num) OVER () AS scope_rate
FROM (SELECT scope, region_name, count(*) AS num FROM placed GROUP BY ALL)"""


def hourly_location_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each location's share of requests per hour."""
    dataset = DataSet(spark, sf_dir)
    return geography.hourly_location_share(dataset.requests(), dataset.range_index())


HOURLY_LOCATION_SHARE_SQL = f"""
SELECT *, num / sum(num) OVER (PARTITION BY hour_start) AS rate
FROM (SELECT date_trunc('hour', requested_at) AS hour_start, location, count(*) AS num
      FROM {sql.with_location(sql.REQUESTS)} GROUP BY ALL)"""


def range_gap_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count traffic in each gap of the IP range file, to prioritize which gaps to fill."""
    dataset = DataSet(spark, sf_dir)
    return geography.range_gap_traffic(dataset.lines(), dataset.ranges())


RANGE_GAP_TRAFFIC_SQL = f"""
WITH bounds AS (
    SELECT start_num, end_num FROM {sql.validated_ranges()} WHERE status = 'ok'
    UNION ALL SELECT -1, -1),
gaps AS (
    SELECT end_num + 1 AS gap_start,
           least(lead(start_num) OVER (ORDER BY start_num) - 1, 4294967295) AS gap_end
    FROM bounds QUALIFY gap_start <= gap_end)
SELECT gap_start, gap_end, count(ip_num) AS num, count(DISTINCT ip_num) AS addresses
FROM gaps LEFT JOIN {_LOCATED_LINES} ON ip_num BETWEEN gap_start AND gap_end
GROUP BY ALL"""


def top_boards_by_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three most visited boards per location."""
    dataset = DataSet(spark, sf_dir)
    range_index, board_index = run_concurrently(
        spark, dataset.range_index, dataset.board_index
    )
    return geography.top_boards_by_location(dataset.lines(), range_index, board_index)


TOP_BOARDS_BY_LOCATION_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY location ORDER BY num DESC, id) AS rank_no
FROM (SELECT location, id, name, count(*) AS num
      FROM {_LOCATED_LINES} JOIN {sql.BOARDS} ON id = {sql.BOARD_ID}
      WHERE location IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 3"""


def visitor_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one profile per IP: views, location, direct visits, distinct articles and top board."""
    dataset = DataSet(spark, sf_dir)
    range_index, board_index = run_concurrently(
        spark, dataset.range_index, dataset.board_index
    )
    return geography.visitor_profiles(dataset.lines(), SITE, range_index, board_index)


VISITOR_PROFILES_SQL = f"""
WITH hits AS (FROM {_LOCATED_LINES} WHERE ip IS NOT NULL),
favourites AS (
    SELECT ip, id AS top_board_id FROM hits JOIN {sql.BOARDS} ON id = {sql.BOARD_ID}
    GROUP BY ip, id QUALIFY row_number() OVER (PARTITION BY ip ORDER BY count(*) DESC, id) = 1)
SELECT ip, count(*) AS num, location, count(*) FILTER ({sql.URL} IS NULL) AS direct_num,
       count(DISTINCT {sql.ARTICLE_URL}) AS articles, top_board_id
FROM hits LEFT JOIN favourites USING (ip) GROUP BY ALL"""
