"""Audience and session analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql
from footfall.plans.data_set import HOST, DataSet
from footfall.reports import audience, routes, visits


def _with_traffic_source(relation: str) -> str:
    return f"""(
    SELECT *, {sql.ascii_lower("referrer")} AS lowered,
           nullif(regexp_extract(lowered, '^https?://([^/:?#]+)', 1), '') AS referrer_host,
           CASE WHEN referrer IS NULL THEN 'direct' WHEN referrer_host IS NULL THEN 'other'
                WHEN referrer_host = '{HOST}' THEN 'internal' ELSE 'external' END AS source
    FROM {relation})"""


def daily_pv_uv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count page views and unique, new and weekly active visitors per day."""
    return audience.daily_pv_uv(DataSet(spark, sf_dir).requests())


DAILY_PV_UV_SQL = f"""
WITH r AS (FROM {sql.REQUESTS}),
seen AS (SELECT DISTINCT client, day FROM r WHERE client IS NOT NULL),
days AS (
    SELECT day, count(*) AS num, count(*) FILTER (is_page) AS page_views,
           count(DISTINCT client) AS visitors
    FROM r GROUP BY day)
SELECT *,
       (SELECT count(*) FROM (SELECT min(day) AS since FROM seen GROUP BY client)
        WHERE since = days.day) AS new_visitors,
       (SELECT count(DISTINCT client) FROM seen
        WHERE seen.day BETWEEN days.day - 6 AND days.day) AS visitors_7d
FROM days"""


def visitor_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new visitors."""
    return audience.visitor_retention(DataSet(spark, sf_dir).requests())


VISITOR_RETENTION_SQL = f"""
WITH seen AS (SELECT DISTINCT client, day FROM {sql.CLIENT_REQUESTS}),
cohorts AS (SELECT client, min(day) AS cohort_day FROM seen GROUP BY client),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, day - cohort_day AS days_later, count(*) AS visitors, cohort_size,
       count(*) / cohort_size AS rate
FROM seen JOIN cohorts USING (client) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, days_later, cohort_size"""


def visitors_online(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count active visitors per minute over a trailing 15-minute window."""
    return audience.visitors_online(DataSet(spark, sf_dir).requests())


VISITORS_ONLINE_SQL = f"""
SELECT date_trunc('minute', requested_at) + to_minutes(later) AS minute_start,
       count(DISTINCT client) AS visitors
FROM (SELECT client, requested_at, unnest(range(15)) AS later FROM {sql.CLIENT_REQUESTS})
GROUP BY ALL"""


def traffic_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute dashboard totals for every combination of day, method and direct or referred traffic."""
    return audience.traffic_cube(DataSet(spark, sf_dir).requests())


TRAFFIC_CUBE_SQL = f"""
SELECT day, method, type, count(*) AS num, count(DISTINCT client) AS visitors,
       coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent
FROM (SELECT *, {sql.VISIT_TYPE} AS type FROM {sql.REQUESTS})
GROUP BY CUBE (day, method, type) HAVING count(*) > 0"""


def referrer_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate traffic by referrer host, including bandwidth used by hotlinked assets."""
    return audience.referrer_sources(DataSet(spark, sf_dir).requests(), HOST)


REFERRER_SOURCES_SQL = f"""
SELECT source, referrer_host, count(*) AS num, count(DISTINCT client) AS visitors,
       count(*) FILTER (is_page) AS page_views,
       coalesce(sum(bytes_sent) FILTER (NOT is_page), 0)::BIGINT AS asset_bytes
FROM {_with_traffic_source(sql.REQUESTS)} GROUP BY ALL"""


def agent_family_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the traffic share of browser families, crawlers and scripts using ordered user agent rules."""
    dataset = DataSet(spark, sf_dir)
    return audience.agent_family_share(dataset.requests(), dataset.table("agent_rules"))


AGENT_FAMILY_SHARE_SQL = f"""
WITH named AS (
    SELECT client, agent_family, robot
    FROM {sql.REQUESTS} LEFT JOIN agent_rules
      ON contains({sql.ascii_lower("agent")}, {sql.ascii_lower("marker")})
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY rule_no) = 1)
SELECT agent_family, robot, count(*) AS num, count(DISTINCT client) AS visitors,
       count(*) / (SELECT count(*) FROM named) AS rate
FROM named GROUP BY agent_family, robot"""


def visit_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each visitor's requests with a 30-minute inactivity timeout."""
    return visits.visit_sessions(DataSet(spark, sf_dir).requests())


VISIT_SESSIONS_SQL = f"""
SELECT client, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS num,
       count(*) FILTER (is_page) AS page_views,
       first(referrer ORDER BY second, line_id) AS entry_referrer
FROM {sql.sessionize(sql.CLIENT_REQUESTS, "second, line_id")} GROUP BY client, visit_no"""


def landing_exit_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count landings, exits and bounces per page."""
    return visits.landing_exit_pages(DataSet(spark, sf_dir).requests())


LANDING_EXIT_PAGES_SQL = f"""
SELECT path, count(*) AS views, count(*) FILTER (place = 1) AS landings,
       count(*) FILTER (place = pages) AS exits, count(*) FILTER (pages = 1) AS bounces,
       bounces / nullif(landings, 0) AS bounce_rate
FROM (SELECT path, count(*) OVER visit AS pages,
             row_number() OVER (visit ORDER BY second, line_id) AS place
      FROM {sql.sessionize(f"(FROM {sql.CLIENT_REQUESTS} WHERE is_page)", "second, line_id")}
      WINDOW visit AS (PARTITION BY client, visit_no))
GROUP BY path"""


def frequent_visit_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contiguous page sequences of any length that occur in at least 0.1% of sessions."""
    return routes.frequent_visit_routes(DataSet(spark, sf_dir).requests())


FREQUENT_VISIT_ROUTES_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT client, visit_no, step,
           row_number() OVER (PARTITION BY client, visit_no ORDER BY second, line_id) AS place
    FROM (SELECT *, regexp_replace(path, '[0-9]+', 'N', 'g') AS step
          FROM {sql.sessionize(f"(FROM {sql.CLIENT_REQUESTS} WHERE is_page)", "second, line_id")}
          QUALIFY step IS DISTINCT FROM lag(step) OVER (PARTITION BY client, visit_no ORDER BY second, line_id))),
total AS (SELECT count(*) AS all_visits FROM steps WHERE place = 1),
routes AS (
    SELECT client, visit_no, place, step AS route, 1::BIGINT AS route_length, 0::BIGINT AS visits FROM steps
    UNION ALL
    SELECT s.client, s.visit_no, s.place, r.route || ' ' || s.step, r.route_length + 1,
           count(DISTINCT (s.client, s.visit_no)) OVER (PARTITION BY r.route, s.step) AS holders
    FROM routes r JOIN steps s ON s.client = r.client AND s.visit_no = r.visit_no AND s.place = r.place + 1
    QUALIFY holders >= 5 AND holders * 1000 >= (FROM total))
SELECT DISTINCT route, route_length, visits, visits / (FROM total) AS rate FROM routes WHERE route_length > 1"""


def search_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily visitors at each funnel step: search, read a thread, then post."""
    return visits.search_funnel(DataSet(spark, sf_dir).requests())


SEARCH_FUNNEL_SQL = f"""
WITH searched AS (
    SELECT *, min(second) FILTER (path = '/search.php') OVER (PARTITION BY client, day) AS first_search
    FROM {sql.CLIENT_REQUESTS}),
opened AS (
    SELECT *, min(second) FILTER (thread_id IS NOT NULL AND second > first_search)
                  OVER (PARTITION BY client, day) AS first_read
    FROM searched WHERE first_search IS NOT NULL)
SELECT day, count(DISTINCT client) AS searchers,
       count(DISTINCT client) FILTER (first_read IS NOT NULL) AS readers,
       count(DISTINCT client) FILTER (method = 'POST' AND path = '/forum.php' AND second > first_read)
           AS posters
FROM opened GROUP BY day"""


def visit_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize session duration, page views and posting activity by referring site."""
    return visits.visit_sources(DataSet(spark, sf_dir).requests(), HOST)


VISIT_SOURCES_SQL = f"""
WITH visits AS (
    SELECT first(referrer ORDER BY second, line_id) AS referrer, count(*) FILTER (is_page) AS page_views,
           max(second) - min(second) AS seconds, bool_or(method = 'POST' AND path = '/forum.php') AS posted
    FROM {sql.sessionize(sql.CLIENT_REQUESTS, "second, line_id")} GROUP BY client, visit_no)
SELECT source, referrer_host, count(*) AS visits, avg(page_views) AS mean_page_views,
       avg(seconds) AS mean_seconds, count(*) FILTER (posted) AS posting_visits
FROM {_with_traffic_source("visits")} GROUP BY ALL"""


def page_dwell_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute percentiles of dwell time (time until the next page view) per endpoint."""
    return visits.page_dwell_times(DataSet(spark, sf_dir).requests())


PAGE_DWELL_TIMES_SQL = f"""
WITH stays AS (
    SELECT regexp_replace(path, '[0-9]+', 'N', 'g') AS endpoint,
           lead(second) OVER (PARTITION BY client ORDER BY second, line_id) - second AS seconds
    FROM {sql.CLIENT_REQUESTS} WHERE is_page)
SELECT endpoint, len(times) AS timed_views, times[(len(times) * 50 + 99) // 100] AS p50_seconds,
       times[(len(times) * 90 + 99) // 100] AS p90_seconds
FROM (SELECT endpoint, list(seconds ORDER BY seconds) AS times
      FROM stays WHERE seconds <= 1800 GROUP BY ALL)"""
