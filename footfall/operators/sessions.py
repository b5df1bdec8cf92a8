"""Sessionize each client's requests.

Requests are first aggregated into *partial sessions*: one client's activity within a time bucket
as long as the session timeout. A bucket cannot contain a gap longer than the timeout, so each
partial session belongs to exactly one session. Only partial sessions are then sorted per client:
at most 48 a day with a 30-minute timeout, regardless of the client's request volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE, floor_to_multiple
from footfall.storage.scratch import checkpoint

SESSION_TIMEOUT_SECONDS = 30 * MINUTE


def build_partial_sessions(
    requests: DataFrame, timeout_seconds: int, *aggregates: Column
) -> DataFrame:
    """Return ``(client, first_second, last_second)`` and ``aggregates`` for each partial session."""
    grouped = requests.groupBy(
        "client", floor_to_multiple("second", timeout_seconds).alias("period")
    )
    bounds = F.min("second").alias("first_second"), F.max("second").alias("last_second")
    return grouped.agg(*bounds, *aggregates).drop("period")


def group_into_sessions(intervals: DataFrame, timeout_seconds: int) -> GroupedData:
    """Group activity intervals into sessions, splitting on gaps longer than ``timeout_seconds``.

    The intervals are partial sessions or previously computed sessions, and may overlap.
    """
    client_window = Window.partitionBy("client").orderBy("first_second", "last_second")
    active_until = F.max("last_second").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = intervals.withColumn("pause", F.col("first_second") - active_until)
    session_index = F.count_if(F.col("pause") > timeout_seconds).over(client_window)
    return with_gaps.withColumn("visit_no", session_index).groupBy("client", "visit_no")


def with_previous_in_session(
    requests: DataFrame, carry: Sequence[str], timeout_seconds: int
) -> DataFrame:
    """Add ``previous``: the ``second``, ``line_id`` and ``carry`` of the session's prior request, or null.

    Requests are sorted only within their time bucket. The last request of the preceding bucket is
    copied in as a boundary row.
    """
    bucketed = checkpoint(requests).withColumns(
        {
            "period": floor_to_multiple("second", timeout_seconds),
            "own": F.struct("second", "line_id", *carry),
        }
    )
    boundary_rows = bucketed.groupBy(
        "client", (F.col("period") + timeout_seconds).alias("period")
    ).agg(F.max("own").alias("own"))
    # Boundary rows have a null ``second``, so they sort first.
    previous = F.lag("own").over(
        Window.partitionBy("client", "period").orderBy("second", "line_id")
    )
    lagged = bucketed.unionByName(boundary_rows, allowMissingColumns=True).withColumn(
        "previous", previous
    )
    previous_in_session = F.expr(
        f"IF(second - previous.second <= {timeout_seconds}, previous, NULL) AS previous"
    )
    return lagged.filter("second IS NOT NULL").select(
        *requests.columns, previous_in_session
    )


def partial_session_aggregates() -> list[Column]:
    """Return the partial session aggregates that :func:`session_aggregates` sums."""
    return [F.count("*").alias("num"), F.count_if("is_page").alias("page_views")]


def session_aggregates() -> list[Column]:
    """Return the session aggregates ``started_at``, ``ended_at``, ``num`` and ``page_views``."""
    return [
        F.timestamp_seconds(F.min("first_second")).alias("started_at"),
        F.timestamp_seconds(F.max("last_second")).alias("ended_at"),
        F.sum("num").alias("num"),
        F.sum("page_views").alias("page_views"),
    ]
