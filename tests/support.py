"""Test data builders and assertion helpers. All log lines are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from footfall.operators.requests import parse_requests
from footfall.plans.data_set import HOST
from footfall.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 11)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds):
    """Return the naive UTC datetime ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def make_request_line(
    offset_seconds=0,
    client="10.0.0.1",
    path="/",
    referrer="-",
    *,
    method="GET",
    agent="Browser/1.0+(Desk)",
    status=0,
    sent=100,
    millis=5,
):
    """Build a well-formed access log line."""
    fields = [
        at(offset_seconds),
        method,
        path,
        client,
        agent,
        referrer,
        HOST,
        status,
        sent,
        50,
        millis,
    ]
    return " ".join(map(str, fields))


def thread(thread_id, page=1):
    """Return the URL path of a thread page."""
    return f"/thread-{thread_id}-{page}-1.html"


def make_url(path):
    return f"http://{HOST}{path}"


def make_message(offset, arrival_seconds, line, topic="weblog", partition=0):
    """Build a row for the ``log_messages`` table."""
    return (offset, topic, partition, at(arrival_seconds), None, line)


def create_arrow_table(schema, rows):
    fields = [column.split() for column in schema.split(",")]
    names = [name for name, _ in fields]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(names, row)) for row in rows], arrow_schema)


def create_dataframe(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_numbered_lines_df(spark, lines):
    return create_dataframe(
        spark, "line_no bigint, line string", list(enumerate(lines, start=1))
    )


def make_log_rows(lines, file_name="ex240311.log"):
    return [(line_id, file_name, line) for line_id, line in enumerate(lines, start=1)]


def log(spark, lines):
    return create_dataframe(spark, SCHEMAS["access_log"], make_log_rows(lines))


def requests(spark, lines):
    return parse_requests(log(spark, lines))


def write_dataset(folder, **tables):
    """Write a Parquet dataset to ``folder``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_duckdb_query(folder, sql):
    """Run ``sql`` on a dataset with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            if table_path.stem in SCHEMAS:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(df):
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""

    def normalise_timestamp(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalise_timestamp, row)) for row in df.collect()]


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing for floating-point rounding error."""

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    def values_equal(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    actual = sort_rows(actual if isinstance(actual, list) else collect_rows(actual))
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_stored_collection(spark, folder, file_format="parquet"):
    """Read a collection directly from its data files, as an external reader would, and drop the partition columns."""
    return spark.read.load(str(folder), file_format).drop("writer", "hour", "slot")


def list_data_files(folder):
    return set(Path(folder).rglob("part-*"))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
