"""Parse well-formed log lines into typed requests.

A line is a valid request if splitting it on spaces gives exactly 12 non-empty fields, of which the
first two are a valid UTC date and time::

    date time method path client agent referrer host status bytes_sent bytes_received millis
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.lines import with_computed_columns

REQUEST_FIELDS = [
    "method",
    "path",
    "client",
    "agent",
    "referrer",
    "host",
    "status",
    "bytes_sent",
    "bytes_received",
    "millis",
]
REQUEST_FIELDS_SCHEMA = (
    "method string, path string, client string, agent string, referrer string, host string, "
    "status bigint, bytes_sent bigint, bytes_received bigint, millis bigint"
)

# The regex checks the format, and the cast rejects dates and times that do not exist.
_EPOCH_SECOND_SQL = r"""
    CASE WHEN left(line, 20) RLIKE r'^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d '
    THEN bigint(try_cast(left(line, 19) AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01 00:00:00')
    END"""
_THREAD_ID_SQL = r"""
    CASE WHEN startswith(path, '/thread-') AND path RLIKE r'^/thread-\d{1,18}-\d+-\d+\.html\z'
    THEN bigint(substring_index(substring_index(path, '-', 2), '-', -1))
    END"""


def _numeric_field_sql(index: int) -> str:
    return rf"CASE WHEN fields[{index}] RLIKE r'^\d{{1,12}}\z' THEN bigint(fields[{index}]) END"


_COLUMN_EXPRESSIONS = {
    "requested_at": "timestamp_seconds(stamp)",
    "day": "date_from_unix_date(int(floor(stamp / 86400)))",
    "method": "fields[2]",
    "path": "fields[3]",
    "client": "nullif(fields[4], '-')",
    "agent": "nullif(fields[5], '-')",
    "referrer": "nullif(fields[6], '-')",
    "host": "fields[7]",
    "status": _numeric_field_sql(8),
    "bytes_sent": _numeric_field_sql(9),
    "bytes_received": _numeric_field_sql(10),
    "millis": _numeric_field_sql(11),
}


def with_request_columns(lines: DataFrame) -> DataFrame:
    """Add ``is_request`` and the parsed request columns, keeping invalid lines with null values.

    Adds ``requested_at``, ``day``, :data:`REQUEST_FIELDS` and the columns of :func:`with_derived_columns`.
    """
    tokenized = with_computed_columns(
        lines, fields=F.split("line", " "), stamp=F.expr(_EPOCH_SECOND_SQL)
    )
    validated = tokenized.selectExpr(
        "*",
        "stamp IS NOT NULL AND size(fields) = 12 AND NOT array_contains(fields, '') AS is_request",
    )
    parsed = validated.selectExpr(
        "* EXCEPT (fields, stamp)",
        *(
            f"CASE WHEN is_request THEN {expr} END AS `{name}`"
            for name, expr in _COLUMN_EXPRESSIONS.items()
        ),
    )
    return with_derived_columns(parsed)


def with_derived_columns(requests: DataFrame) -> DataFrame:
    """Add ``second`` (since the epoch), ``is_page`` (not an asset), ``is_error`` and ``thread_id``."""
    return requests.selectExpr(
        "*",
        "unix_seconds(requested_at) AS second",
        "path = '/' OR endswith(path, '.php') OR endswith(path, '.html') AS is_page",
        "status > 0 AS is_error",
        f"{_THREAD_ID_SQL} AS thread_id",
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse lines with :func:`with_request_columns` and keep only valid requests."""
    return with_request_columns(lines).filter("is_request")


def prefilter_by_substring(requests: DataFrame, substring: str) -> DataFrame:
    """Prefilter raw lines ahead of a filter that only matches lines containing ``substring``.

    Catalyst pushes this cheap predicate down so it runs before parsing. Stored requests are already
    parsed and have no ``line`` column, so they are returned unchanged.
    """
    return (
        requests.filter(F.col("line").contains(substring))
        if "line" in requests.columns
        else requests
    )


def filter_known_clients(requests: DataFrame) -> DataFrame:
    """Return requests with a non-null client."""
    return requests.filter("client IS NOT NULL")


def filter_thread_reads(requests: DataFrame) -> DataFrame:
    """Return thread page requests from known clients."""
    return filter_known_clients(prefilter_by_substring(requests, " /thread-")).filter(
        "thread_id IS NOT NULL"
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a ``line`` that is not a valid request."""
    return F.expr("""CASE WHEN line IS NULL THEN 'no_value'
                WHEN trim(line) = '' THEN 'blank'
                WHEN startswith(line, '#') THEN 'header'
                WHEN array_contains(split(line, ' '), '') THEN 'empty_field'
                WHEN size(split(line, ' ')) != 12 THEN 'field_count'
                ELSE 'bad_time' END""")
