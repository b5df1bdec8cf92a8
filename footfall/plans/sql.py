"""DuckDB SQL fragments shared by the ``_SQL`` constants of this package."""

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_PATTERN = r"[\t-\r ]"
_SITE_PATTERN = r"http://forum\.example\.com/"
_IP_PATTERN = r"([0-9]{1,3}\.){3}[0-9]{1,3}"

IP = f"nullif(regexp_extract(line, '{_IP_PATTERN}'), '')"
URL = rf"nullif(regexp_extract(line, '(https?://.*?){_WHITESPACE_PATTERN}', 1), '')"
ARTICLE_URL = rf"nullif(regexp_extract(line, '{_WHITESPACE_PATTERN}({_SITE_PATTERN}thread[^\r\n]*?\.html)', 1), '')"
BOARD_ID = "nullif(regexp_extract(line, 'fid=([0-9]+)', 1), '')"
VISIT_TYPE = f"CASE WHEN {URL} IS NULL THEN 'direct' ELSE 'inDirect' END"


def _matches_page(path: str) -> str:
    return f"regexp_matches(line, '{_WHITESPACE_PATTERN}{_SITE_PATTERN}' || regexp_escape('{path}') || '{_WHITESPACE_PATTERN}')"


SEARCH_LABEL = f"""CASE
    WHEN {_matches_page("search.php?mod=blog")} THEN 'blog'
    WHEN {_matches_page("search.php?mod=forum")} THEN 'forum' END"""
NAV_LABEL = f"""CASE
    WHEN {_matches_page("forum.php?mod=guide")} THEN 'guide'
    WHEN {_matches_page("home.php?mod=space&do=blog")} THEN 'blog'
    WHEN {_matches_page("forum.php?mod=collection")} THEN 'collection'
    WHEN {_matches_page("home.php")} THEN 'home'
    WHEN {_matches_page("home.php?mod=space&do=share")} THEN 'space' END"""

BOARDS = """(
    SELECT record ->> 'id' AS id, record ->> 'name' AS name, record ->> 'rank' AS rank
    FROM (SELECT line_no, CASE WHEN json_valid(line) THEN line END AS record FROM board_lines)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1)"""

MESSAGES = "(SELECT DISTINCT * FROM log_messages)"


def ascii_lower(text: str) -> str:
    """Return a SQL expression that lowercases only the ASCII letters in ``text``."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def ip_to_number(ip: str) -> str:
    """Return a SQL expression that converts a dotted-decimal IPv4 address to an integer."""
    octets = [
        f"TRY_CAST(split_part({ip}, '.', {n}) AS USMALLINT)::BIGINT"
        for n in (1, 2, 3, 4)
    ]
    return "(({} << 24) | ({} << 16) | ({} << 8) | {})".format(*octets)


def validated_ranges(table: str = "ip_range_lines") -> str:
    """Return a subquery that parses each line of an IP range table and adds its validation status."""
    trim_pattern = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
    return f"""(
    WITH cut AS (
        SELECT line_no,
               [regexp_replace(field, {trim_pattern}, '', 'g')
                FOR field IN string_split(regexp_replace(line, {trim_pattern}, '', 'g'), chr(9))] AS f
        FROM {table}),
    parsed AS (
        SELECT line_no, {ip_to_number("f[1]")} AS start_num, {ip_to_number("f[2]")} AS end_num, f[3] AS location
        FROM cut
        WHERE len(f) >= 3
          AND regexp_full_match(f[1], '{_IP_PATTERN}') AND regexp_full_match(f[2], '{_IP_PATTERN}')),
    sound AS (SELECT * FROM parsed WHERE start_num <= end_num),
    overlapping AS (
        SELECT later.line_no FROM sound later JOIN sound earlier
          ON later.start_num <= earlier.end_num AND later.end_num >= earlier.start_num
        GROUP BY later.line_no HAVING min(earlier.line_no) < later.line_no)
    SELECT line_no,
           CASE WHEN start_num IS NULL THEN 'malformed'
                WHEN start_num > end_num THEN 'inverted'
                WHEN line_no IN (FROM overlapping) THEN 'overlap'
                ELSE 'ok' END AS status,
           start_num, end_num, location
    FROM cut LEFT JOIN parsed USING (line_no))"""


def with_location(relation: str, ranges_table: str = "ip_range_lines") -> str:
    """Return a subquery that adds ``ip``, ``ip_status`` and the matching IP range for each ``line``."""
    return f"""(
    SELECT l.*, r.start_num, r.end_num, r.location,
           CASE WHEN ip IS NULL THEN 'no_ip'
                WHEN r.start_num IS NULL THEN 'unmatched' ELSE 'matched' END AS ip_status
    FROM (SELECT *, {IP} AS ip, {ip_to_number("ip")} AS ip_num FROM {relation}) l
    LEFT JOIN (FROM {validated_ranges(ranges_table)} WHERE status = 'ok') r
      ON ip_num BETWEEN r.start_num AND r.end_num)"""


def requests(relation: str = "access_log") -> str:
    """Return a subquery that parses ``line`` into request columns and drops malformed lines."""
    numeric_columns = ", ".join(
        f"CASE WHEN regexp_full_match(f[{index}], '[0-9]{{1,12}}') THEN f[{index}]::BIGINT END AS {name}"
        for index, name in enumerate(
            ["status", "bytes_sent", "bytes_received", "millis"], start=9
        )
    )
    return rf"""(
    SELECT * EXCLUDE (f), requested_at::DATE AS day, epoch(requested_at)::BIGINT AS second,
           f[3] AS method, f[4] AS path, nullif(f[5], '-') AS client, nullif(f[6], '-') AS agent,
           nullif(f[7], '-') AS referrer, f[8] AS host, {numeric_columns},
           f[4] = '/' OR f[4] LIKE '%.php' OR f[4] LIKE '%.html' AS is_page,
           TRY_CAST(regexp_extract(f[4], '^/thread-([0-9]{{1,18}})-[0-9]+-[0-9]+\.html$', 1) AS BIGINT)
               AS thread_id
    FROM (SELECT *, string_split(line, ' ') AS f,
                 try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S') AS requested_at
          FROM {relation})
    WHERE len(f) = 12 AND NOT list_contains(f, '') AND year(requested_at) > 0
      AND strftime(requested_at, '%Y-%m-%d %H:%M:%S') = f[1] || ' ' || f[2])"""


REQUESTS = requests()
CLIENT_REQUESTS = f"(FROM {REQUESTS} WHERE client IS NOT NULL)"
THREAD_READS = f"(FROM {CLIENT_REQUESTS} WHERE thread_id IS NOT NULL)"
THREAD_TRANSITIONS = f"""(
    SELECT TRY_CAST(regexp_extract(referrer, '^{_SITE_PATTERN}thread-([0-9]{{1,18}})-', 1) AS BIGINT) AS src,
           thread_id AS dst
    FROM {REQUESTS} WHERE src != dst)"""

# Convert arrival times to timezone-naive UTC timestamps to match the request timestamps.
ARRIVED_AT = "make_timestamp(epoch_us(arrived_at))"


def sessionize(relation: str, order_by: str, idle_seconds: int = 1800) -> str:
    """Return a subquery that adds ``visit_no``, incremented per client after each gap over ``idle_seconds``."""
    return f"""(
    SELECT *, count(*) FILTER (pause > {idle_seconds}) OVER (PARTITION BY client ORDER BY {order_by}) AS visit_no
    FROM (SELECT *, second - lag(second) OVER (PARTITION BY client ORDER BY {order_by}) AS pause
          FROM {relation}))"""
