"""Queries that detect attacks on the forum and identify their source IPs."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.deny_list import publish_deny_list
from footfall.learning.abuse import get_latest_verdicts
from footfall.plans import sql
from footfall.plans.data_set import DataSet
from footfall.reports import security
from footfall.storage.scratch import create_scratch_dir


def attack_suspects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect minutes with attack-level traffic and return the 10 most active IPs in each."""
    return security.attack_suspects(DataSet(spark, sf_dir).requests())


ATTACK_SUSPECTS_SQL = f"""
WITH r AS (SELECT date_trunc('minute', requested_at) AS minute_start, client FROM {sql.REQUESTS}),
minutes AS (SELECT minute_start, count(*) AS minute_num FROM r GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY minute_start ORDER BY num DESC, client) AS rank_no
FROM (SELECT minute_start, client, count(*) AS num, minute_num
      FROM r JOIN minutes USING (minute_start)
      WHERE client IS NOT NULL AND minute_num > 5 * (SELECT quantile_disc(minute_num, 0.5) FROM minutes)
      GROUP BY ALL)
QUALIFY rank_no <= 10"""


def firewall_deny_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the minimal list of CIDR blocks that covers every abusive IP and no other visitor."""
    dataset = DataSet(spark, sf_dir)
    return publish_deny_list(
        dataset.table("ip_verdicts"), dataset.lines(), create_scratch_dir(spark)
    )


FIREWALL_DENY_LIST_SQL = rf"""
WITH judged AS (
    SELECT {sql.ip_to_number("ip")} AS n, arg_max(abusive, (reviewed_at, verdict_id)) AS abusive FROM ip_verdicts
    WHERE abusive IS NOT NULL AND regexp_full_match(ip, '([0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}') AND n < 4294967296
    GROUP BY n),
known AS (
    FROM judged FULL JOIN (
        SELECT {sql.ip_to_number("ip")} AS n, count(*) AS num FROM (SELECT {sql.IP} AS ip FROM access_log) GROUP BY n)
    USING (n)),
clean AS (
    FROM (SELECT *, unnest(range(9)) AS bits FROM known)
    QUALIFY bool_and(coalesce(abusive, false)) OVER (PARTITION BY bits, n >> bits)),
blocks AS (
    SELECT min(n) AS low, ceil(log2(xor(min(n), max(n)) + 1))::BIGINT AS size, count(*) AS denied,
           coalesce(sum(num), 0)::BIGINT AS num
    FROM (SELECT n, num, max(bits) AS bits FROM clean GROUP BY ALL) GROUP BY bits, n >> bits)
SELECT concat_ws('.', low >> 24, (low >> 16) & 255, (low >> 8) & 255, ((low & 255) >> size) << size)
           || '/' || (32 - size) AS cidr, denied, num
FROM blocks"""


def ip_peak_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each client's peak 60-second request count, to choose a rate limit and identify affected clients."""
    return security.ip_peak_rates(DataSet(spark, sf_dir).requests())


IP_PEAK_RATES_SQL = f"""
SELECT client, count(*) AS num, max(recent) AS peak_num,
       first(requested_at ORDER BY recent DESC, second) AS peak_at
FROM (SELECT *, count(*) OVER (PARTITION BY client ORDER BY second RANGE 59 PRECEDING) AS recent
      FROM {sql.CLIENT_REQUESTS})
GROUP BY client"""


def rate_limit_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected requests and affected abusive and benign clients for six candidate rate limits."""
    dataset = DataSet(spark, sf_dir)
    return security.rate_limit_impact(
        dataset.requests(), get_latest_verdicts(dataset.table("ip_verdicts"))
    )


RATE_LIMIT_IMPACT_SQL = f"""
WITH tried AS (
    SELECT *, unnest([5, 10, 20, 50, 100, 200])::BIGINT AS per_minute
    FROM (SELECT client, row_number() OVER (PARTITION BY client, date_trunc('minute', requested_at)) AS nth
          FROM {sql.CLIENT_REQUESTS})),
labels AS (
    SELECT ip AS client, arg_max(abusive, (reviewed_at, verdict_id)) AS label FROM ip_verdicts GROUP BY ip)
SELECT per_minute, count(*) FILTER (nth > per_minute) AS refused_num,
       count(DISTINCT client) FILTER (nth > per_minute) AS clients_hit,
       count(DISTINCT client) FILTER (nth > per_minute AND label) AS abusive_hit,
       count(DISTINCT client) FILTER (nth > per_minute AND NOT label) AS harmless_hit
FROM tried LEFT JOIN labels USING (client) GROUP BY per_minute"""


def login_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect bursts of 10 or more login attempts by one client, which suggest a brute-force attack."""
    return security.login_bursts(DataSet(spark, sf_dir).requests())


_LOGIN_ATTEMPTS = (
    f"(FROM {sql.CLIENT_REQUESTS} WHERE method = 'POST' AND path = '/member.php')"
)
LOGIN_BURSTS_SQL = f"""
SELECT client, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS attempts,
       count(*) FILTER (status > 0) AS errors
FROM {sql.sessionize(_LOGIN_ATTEMPTS, "second", idle_seconds=300)}
GROUP BY client, visit_no HAVING attempts >= 10"""


def suspicious_subnets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top 10 subnets (/24) by distinct active IPs, to detect distributed attacks."""
    return security.suspicious_subnets(DataSet(spark, sf_dir).requests())


SUSPICIOUS_SUBNETS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY day ORDER BY addresses DESC, num DESC, block_start) AS rank_no
FROM (SELECT day, ip_num // 256 * 256 AS block_start, count(DISTINCT ip_num) AS addresses,
             count(*) AS num
      FROM (SELECT day, {sql.IP} AS ip, {sql.ip_to_number("ip")} AS ip_num FROM {sql.REQUESTS})
      WHERE ip IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 10"""


def similar_scrapers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find IP pairs that fetch nearly identical sets of threads, which suggests one scraper uses both."""
    return security.similar_scrapers(DataSet(spark, sf_dir).requests())


def linked_address_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of IPs sharing session tokens, such as roaming visitors or coordinated attackers."""
    return security.linked_address_groups(DataSet(spark, sf_dir).requests())


LINKED_ADDRESS_GROUPS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT client, regexp_extract(referrer, '[?&]sid=([0-9a-f]+)', 1) AS token
    FROM {sql.CLIENT_REQUESTS} WHERE token != ''),
reach AS (
    SELECT client, client AS other FROM uses
    UNION
    SELECT reach.client, far.client
    FROM reach JOIN uses near ON near.client = other JOIN uses far USING (token))
SELECT client, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY client"""
