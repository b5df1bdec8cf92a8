"""DuckDB SQL for the standard reports, shared by their batch and streaming versions.

Each function takes a relation with ``line`` and ``batch_start`` columns and returns SQL that
aggregates each batch independently.
"""

from footfall.plans import sql


def pv_by_ip(lines: str) -> str:
    """Build SQL to count log lines per IP."""
    return (
        f"SELECT batch_start, {sql.IP} AS ip, count(*) AS num FROM {lines} GROUP BY ALL"
    )


def location_share(lines: str) -> str:
    """Build SQL to compute the log line count and traffic share per IP range."""
    return f"""
    SELECT *, num / sum(num) OVER (PARTITION BY batch_start) AS rate
    FROM (SELECT batch_start, ip_status, start_num, end_num, location, count(*) AS num
          FROM {sql.with_location(lines)} GROUP BY ALL)"""


def top_articles(lines: str) -> str:
    """Build SQL to select the 50 most frequent article URLs."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY num DESC, url) AS rank_no
    FROM (SELECT batch_start, {sql.ARTICLE_URL} AS url, count(*) AS num FROM {lines} GROUP BY ALL)
    WHERE url IS NOT NULL QUALIFY rank_no <= 50"""


def board_pv(lines: str) -> str:
    """Build SQL to count log lines per known board."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY num, id) AS sort_no
    FROM (SELECT batch_start, id, name, rank, count(*) AS num
          FROM {lines} JOIN {sql.BOARDS} ON id = {sql.BOARD_ID} GROUP BY ALL)"""


def search_usage(lines: str) -> str:
    """Build SQL to count log lines per search type."""
    return f"""
    SELECT batch_start, {sql.SEARCH_LABEL} AS search, count(*) AS num
    FROM {lines} WHERE search IS NOT NULL GROUP BY ALL"""


def nav_usage(lines: str) -> str:
    """Build SQL to count log lines per navigation entry."""
    return f"""
    SELECT batch_start, {sql.NAV_LABEL} AS type, count(*) AS num
    FROM {lines} WHERE type IS NOT NULL GROUP BY ALL"""


def direct_vs_indirect(lines: str) -> str:
    """Build SQL to count log lines with and without a URL."""
    return f"SELECT batch_start, {sql.VISIT_TYPE} AS type, count(*) AS num FROM {lines} GROUP BY ALL"


def suspicious_ips(lines: str) -> str:
    """Build SQL to select the top 10 IPs by number of non-empty log lines."""
    return f"""
    SELECT batch_start,
           row_number() OVER (PARTITION BY batch_start ORDER BY num DESC, ip NULLS LAST) AS rank_no,
           ip, num
    FROM ({pv_by_ip(f"(FROM {lines} WHERE line != '')")}) QUALIFY rank_no <= 10"""


def word_count(lines: str) -> str:
    """Build SQL to count occurrences per token."""
    return f"""
    SELECT batch_start, word, count(*) AS num
    FROM (SELECT batch_start, unnest(string_split(rtrim(line, ' '), ' ')) AS word
          FROM {lines} WHERE NOT regexp_full_match(line, ' +'))
    GROUP BY ALL"""


def visitor_items(lines: str) -> str:
    """The three visitor reports as ``(batch_start, collection, item, num)``."""
    return f"""
    SELECT batch_start, 'pv_1' AS collection, coalesce(ip, '') AS item, num FROM ({pv_by_ip(lines)})
    UNION ALL
    SELECT batch_start, 'direct_or_indirect_7', type, num FROM ({direct_vs_indirect(lines)})
    UNION ALL
    SELECT batch_start, 'danger_IP_8', coalesce('Some(' || ip || ')', 'None'), num
    FROM ({suspicious_ips(lines)})"""


def content_items(lines: str) -> str:
    """The five content reports as ``(batch_start, collection, item, num, rate)``."""
    return f"""
    SELECT batch_start, 'IP_rate_2' AS collection,
           CASE ip_status WHEN 'no_ip' THEN 'None' WHEN 'unmatched' THEN 'unmatched'
                ELSE '(' || start_num || ',' || end_num || ',' || location || ')' END AS item,
           NULL::BIGINT AS num, rate
    FROM ({location_share(lines)})
    UNION ALL
    SELECT batch_start, 'Top50_3', url, num, NULL FROM ({top_articles(lines)})
    UNION ALL
    SELECT batch_start, 'module_pv_4',
           '[' || id || ',' || coalesce(name, 'null') || ',' || coalesce(rank, 'null') || ']', num, NULL
    FROM ({board_pv(lines)})
    UNION ALL
    SELECT batch_start, 'search_use_num_5', search, num, NULL FROM ({search_usage(lines)})
    UNION ALL
    SELECT batch_start, 'navi_6', type, num, NULL FROM ({nav_usage(lines)})"""
