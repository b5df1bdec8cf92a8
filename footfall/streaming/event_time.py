"""Streaming jobs based on event time rather than arrival time.

A request is *on time* if it reaches the broker 0 to 600 seconds after its event time. This depends
only on the message, so unlike watermark-based lateness it does not change when the stream is
replayed or consumed at a different rate.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.concurrency import run_concurrently
from footfall.functions.clock import MINUTE, floor_to_multiple, period_start
from footfall.functions.pages import SEARCH_PATH
from footfall.operators.ranking import count_by, sum_counts_by
from footfall.operators.requests import filter_known_clients, parse_requests
from footfall.operators.sessions import (
    SESSION_TIMEOUT_SECONDS,
    partial_session_aggregates,
    group_into_sessions,
    build_partial_sessions,
    session_aggregates,
)
from footfall.sources.feeds import MESSAGE_ID_COLUMNS, MESSAGE_ID_SCHEMA
from footfall.storage.tables import ParquetTable
from footfall.storage.timeline import expand_time_ranges
from footfall.streaming.job import FeedJob

MAX_DELAY_SECONDS = 10 * MINUTE


def is_on_time() -> Column:
    """Return a boolean column indicating whether a request arrived on time."""
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("requested_at")
    return delay_micros.between(0, MAX_DELAY_SECONDS * 1_000_000)


def parse_on_time_requests(batch_df: DataFrame) -> DataFrame:
    """Parse ``batch_df`` and return the on-time requests from known clients."""
    return filter_known_clients(parse_requests(batch_df)).filter(is_on_time())


class MinuteTraffic(FeedJob):
    """Count on-time requests, visitors and errors per minute. Late or early requests are counted and quarantined."""

    grain_seconds = MINUTE

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._minutes = self.timeline(
            "minute_traffic",
            "minute_start timestamp, num bigint, visitors bigint, errors bigint, untimely_num bigint",
            "minute_start",
        )
        self._untimely = ParquetTable(
            spark,
            f"{folder}/untimely",
            f"{MESSAGE_ID_SCHEMA}, arrived_at timestamp, line string, epoch bigint",
            ["epoch"],
        )

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        requests = self.first_deliveries(
            parse_requests(batch_df).withColumn("timely", is_on_time()),
            epoch,
            period_start("requested_at", MINUTE).alias("minute_start"),
            "timely",
            "is_error",
            F.expr("IF(timely, client, NULL) AS client"),
            F.expr("IF(timely, NULL, line) AS line"),
        )
        quarantined = requests.filter("NOT timely").withColumn("epoch", F.lit(epoch))
        run_concurrently(
            self.spark,
            lambda: self._untimely.replace(quarantined),
            lambda: self._count(requests, epoch),
        )

    def result(self) -> DataFrame:
        """Return the per-minute counts, including minutes that may still receive data."""
        return self._minutes.rows()

    def untimely(self) -> DataFrame:
        """Return the messages that arrived too late or before their event time."""
        return self._untimely.read().drop("epoch")

    def _count(self, requests: DataFrame, epoch: int) -> None:
        client_counts = requests.groupBy("minute_start", "client").agg(
            F.expr("count_if(timely) AS num"),
            F.expr("count_if(timely AND is_error) AS errors"),
            F.expr("count_if(NOT timely) AS untimely_num"),
        )
        journal, time_ranges = self.record(
            "client_minutes", client_counts, epoch, "minute_start"
        )
        slots = journal.stored_slots(time_ranges)
        minute_counts = (
            journal.read(slots)
            .groupBy("minute_start")
            .agg(
                F.count_distinct("client").alias("visitors"),
                *(
                    F.sum(name).alias(name)
                    for name in ("num", "errors", "untimely_num")
                ),
            )
        )
        self._minutes.put(minute_counts, slots)


class RateAlerts(FeedJob):
    """Emit an alert per client and one-minute sliding window with at least ``threshold`` on-time requests.

    Windows slide every 10 seconds. Requests are pre-aggregated into 10-second panes, and only those
    counts are replicated to the six overlapping windows.
    """

    grain_seconds = 10

    def __init__(self, spark: SparkSession, folder: str, threshold: int = 20):
        super().__init__(spark, folder, threshold=threshold)
        self._threshold = threshold
        self._alerts = self.timeline(
            "rate_alerts",
            "window_start timestamp, client string, num bigint",
            "window_start",
        )

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        pane = period_start("requested_at", self.grain_seconds).alias("pane")
        requests = self.first_deliveries(
            parse_on_time_requests(batch_df), epoch, "client", pane
        )
        pane_counts = count_by(requests, "client", "pane")
        journal, time_ranges = self.record("panes", pane_counts, epoch, "pane")

        overlap_seconds = MINUTE - self.grain_seconds
        affected_slots = self._alerts.slots_for(
            expand_time_ranges(time_ranges, before=overlap_seconds)
        )
        pane_counts = journal.read_around(
            expand_time_ranges(affected_slots, after=overlap_seconds)
        )
        window = F.window("pane", f"{MINUTE} seconds", f"{self.grain_seconds} seconds")
        window_counts = sum_counts_by(pane_counts, window, "client").withColumn(
            "window_start", F.col("window.start")
        )
        self._alerts.put(
            window_counts.filter(F.col("num") >= self._threshold), affected_slots
        )

    def result(self) -> DataFrame:
        """Return one row per alert, including alerts for open windows."""
        return self._alerts.rows()


class StreamingSessions(FeedJob):
    """Sessionize on-time requests, which may arrive out of order and merge two existing sessions.

    Sessions are partitioned by the slot in which they end. New requests can only affect sessions that
    end at most the idle timeout before them, so earlier slots are not rewritten.
    """

    grain_seconds = 5 * MINUTE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        idle_seconds: int = SESSION_TIMEOUT_SECONDS,
    ):
        super().__init__(spark, folder, idle_seconds=idle_seconds)
        self._idle_seconds = idle_seconds
        self._visits = self.timeline(
            "visits",
            "client string, started_at timestamp, ended_at timestamp, num bigint, page_views bigint",
            "ended_at",
        )

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        if epoch <= self._visits.last_change():
            return
        requests = self.first_deliveries(
            parse_on_time_requests(batch_df), epoch, "client", "second", "is_page"
        )
        partials = build_partial_sessions(
            requests, self._idle_seconds, *partial_session_aggregates()
        )
        partials, end_ranges = self.with_spans(
            partials.withColumn("ended_at", F.timestamp_seconds("last_second")),
            "ended_at",
        )
        if not end_ranges:
            return
        earliest_start = partials.select(F.min("first_second")).first()[0]
        affected_slots = self._visits.slots_since(earliest_start - self._idle_seconds)

        def merge_sessions() -> DataFrame:
            existing_sessions = self._visits.read(affected_slots).selectExpr(
                "client",
                "unix_seconds(started_at) AS first_second",
                "unix_seconds(ended_at) AS last_second",
                "num",
                "page_views",
            )
            intervals = partials.drop("ended_at").unionByName(existing_sessions)
            return group_into_sessions(intervals, self._idle_seconds).agg(
                *session_aggregates()
            )

        self._visits.change(
            epoch, merge_sessions, affected_slots + self._visits.slots_for(end_ranges)
        )

    def result(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        return self._visits.rows()


class SearchFollowups(FeedJob):
    """Match each on-time search to the first thread its client views within ``within_seconds``.

    Searches and thread views are merged into one timeline per client, with at most one row per second,
    which avoids a many-to-many join between a busy client's searches and views.
    """

    grain_seconds = MINUTE

    def __init__(
        self, spark: SparkSession, folder: str, within_seconds: int = 5 * MINUTE
    ):
        super().__init__(spark, folder, within_seconds=within_seconds)
        self._within = within_seconds
        self._followups = self.timeline(
            "search_followups",
            f"{MESSAGE_ID_SCHEMA}, client string, thread_id bigint, delay_seconds bigint, made_at timestamp",
            "made_at",
        )

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        # Only searches keep their message ID, so views are deduplicated by client, thread and second.
        is_search = F.col("path") == SEARCH_PATH
        events = (
            parse_on_time_requests(batch_df)
            .filter(is_search | F.isnotnull("thread_id"))
            .select(
                *(
                    F.when(is_search, F.col(name)).alias(name)
                    for name in MESSAGE_ID_COLUMNS
                ),
                "client",
                "second",
                "thread_id",
            )
        )
        events = events.distinct().withColumn("made_at", F.timestamp_seconds("second"))
        journal, time_ranges = self.record("steps", events, epoch, "made_at")

        affected_slots = journal.stored_slots(
            expand_time_ranges(time_ranges, before=self._within)
        )
        searches = journal.read(affected_slots).filter("thread_id IS NULL")
        searches = searches.select(
            *MESSAGE_ID_COLUMNS, "client", "second", "made_at"
        ).distinct()
        followups = self._next_reads(
            journal.read_around(expand_time_ranges(affected_slots, after=self._within))
        )
        self._followups.put(
            searches.join(followups, ["client", "second"], "left"), affected_slots
        )

    def result(self) -> DataFrame:
        """Return one row per search; ``thread_id`` and ``delay_seconds`` are null until a thread view follows."""
        return self._followups.rows().drop("made_at")

    def _next_reads(self, events: DataFrame) -> DataFrame:
        """Find the next thread view within the time limit for each second in which a client searches."""
        events_by_second = events.groupBy("client", "second").agg(
            F.min("thread_id").alias("opened"),
            F.bool_or(F.isnull("thread_id")).alias("searched"),
        )
        # Replicate each row to the previous time bucket so that searches can match views across the boundary.
        bucket_start = floor_to_multiple("second", self._within)
        buckets = F.posexplode(
            F.array(bucket_start, bucket_start - self._within)
        ).alias("lent", "block")
        window = Window.partitionBy("client", "block").orderBy(F.desc("second"))
        thread_view = F.when(F.isnotnull("opened"), F.struct("second", "opened"))
        next_view = F.last(thread_view, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        matched = events_by_second.select("*", buckets).withColumn("next", next_view)
        return matched.filter(
            f"searched AND lent = 0 AND next.second - second <= {self._within}"
        ).selectExpr(
            "client",
            "second",
            "next.opened AS thread_id",
            "next.second - second AS delay_seconds",
        )
