"""Stateful streaming jobs that maintain running totals over the whole feed.

Totals are kept in Spark's RocksDB state store, and each micro-batch writes only the keys it
updated. Its cost therefore scales with the batch size, not with how long the job has been running.
"""

from abc import abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.fields import extract_article_url, extract_ip
from footfall.operators.lines import compute_and_drop_nulls
from footfall.operators.ranges import RangeIndex
from footfall.operators.ranking import count_by, top_k
from footfall.operators.requests import parse_requests
from footfall.reports.traffic import TOP_ARTICLES
from footfall.sources.feeds import MESSAGE_ID_COLUMNS
from footfall.storage.changelog import ChangeLog
from footfall.storage.paths import SharedPath
from footfall.storage.tables import ParquetTable
from footfall.streaming.job import TRIGGER_SECONDS, FeedJob, checkpointed_writer

# Keep state on disk, and upload only the micro-batch's changelog on each commit.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


class StatefulJob(FeedJob):
    """A streaming aggregation in update mode: :meth:`process` receives the totals updated by each micro-batch."""

    @abstractmethod
    def aggregate(self, feed: DataFrame) -> DataFrame:
        """Build the streaming aggregation over ``feed``."""

    def start(
        self, feed: DataFrame, every_seconds: int | None = TRIGGER_SECONDS
    ) -> StreamingQuery:
        self.keep_settings()
        writer = checkpointed_writer(
            self.aggregate(feed), self.folder, every_seconds
        ).outputMode("update")
        # A query copies the session config when it starts, so the config can be restored afterwards.
        with _QUERY_START_LOCK:
            unset_keys = [
                key for key in _STATE_SETTINGS if self.spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    self.spark.conf.set(key, _STATE_SETTINGS[key])
                return writer.foreachBatch(self.process).start()
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)


def page_view_totals(spark: SparkSession, folder: str) -> ChangeLog:
    """Return the output table of :class:`RunningPageViews` under ``folder``."""
    schema = (
        "ip string, num bigint, first_arrived_at timestamp, last_arrived_at timestamp"
    )
    return ChangeLog(spark, f"{folder}/page_views", schema, ["ip"])


def new_visitor_list(spark: SparkSession, folder: str) -> ChangeLog:
    """Return the output table of :class:`NewVisitors` under ``folder``."""
    schema = "ip string, first_arrived_at timestamp, location string"
    return ChangeLog(spark, f"{folder}/new_visitors", schema, ["ip"])


class RunningPageViews(StatefulJob):
    """Maintains a running message count per IP address, with the first and last arrival times."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = page_view_totals(spark, folder)

    def aggregate(self, feed: DataFrame) -> DataFrame:
        messages = feed.filter("line IS NOT NULL").select(
            *MESSAGE_ID_COLUMNS, "arrived_at", extract_ip("line").alias("ip")
        )
        return (
            messages.dropDuplicates(MESSAGE_ID_COLUMNS)
            .groupBy("ip")
            .agg(
                F.count("*").alias("num"),
                F.min("arrived_at").alias("first_arrived_at"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
        )

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        self._totals.put(batch_df, epoch)

    def result(self) -> DataFrame:
        """Return the stored totals. Lines without an IP address are counted under a null key."""
        return self._totals.read()


class DailyLeaderboard(StatefulJob):
    """Maintains the top ``k`` articles by views per request day, with no cutoff for late data.

    Counts only increase, so a day's top ``k`` can be computed from its previous top ``k`` and the
    articles updated in the current micro-batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, site: str, k: int = TOP_ARTICLES
    ):
        super().__init__(spark, folder, site=site, k=k)
        self._site = site
        self._k = k
        schema = "day date, url string, num bigint, rank_no bigint"
        self._leaders = ParquetTable(spark, f"{folder}/leaderboard", schema, ["day"])

    def aggregate(self, feed: DataFrame) -> DataFrame:
        articles = parse_requests(
            compute_and_drop_nulls(feed, url=extract_article_url("line", self._site))
        )
        return count_by(
            articles.select(*MESSAGE_ID_COLUMNS, "day", "url").dropDuplicates(
                MESSAGE_ID_COLUMNS
            ),
            "day",
            "url",
        )

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        self._leaders.fold(epoch, self._best(batch_df), self._best)

    def result(self) -> DataFrame:
        """Return the stored daily leaderboards."""
        return self._leaders.read()

    def _best(self, counts: DataFrame) -> DataFrame:
        latest_counts = counts.groupBy("day", "url").agg(F.max("num").alias("num"))
        return top_k(latest_counts, self._k, [F.desc("num"), "url"], ["day"])


class NewVisitors(StatefulJob):
    """Detects and geolocates IP addresses that appear in the feed but not in the ``archive`` of log lines.

    Archived IPs are loaded into the state store in the first micro-batch and are never read again.
    An IP is written when it first appears, and updated only if a message with an earlier
    ``arrived_at`` is received.
    """

    def __init__(
        self, spark: SparkSession, folder: str, archive: DataFrame, ranges: RangeIndex
    ):
        super().__init__(spark, folder)
        self._ranges = ranges
        self._visitors = new_visitor_list(spark, folder)
        self._known = SharedPath(spark, f"{folder}/known_addresses")
        if not (self._known / "_SUCCESS").exists():
            archived_ips = (
                compute_and_drop_nulls(archive, ip=extract_ip("line"))
                .select("ip")
                .distinct()
            )
            archived_ips.write.mode("append").parquet(str(self._known))

    def aggregate(self, feed: DataFrame) -> DataFrame:
        archived_ips = self.spark.readStream.schema("ip string").parquet(
            str(self._known)
        )
        # In a streaming query, now() is the micro-batch timestamp, which is stable across retries.
        arrivals = compute_and_drop_nulls(feed, ip=extract_ip("line")).selectExpr(
            "ip", "arrived_at", "now() AS batch"
        )
        visitors = (
            arrivals.unionByName(archived_ips, allowMissingColumns=True)
            .groupBy("ip")
            .agg(
                F.min("arrived_at").alias("first_arrived_at"),
                F.expr("bool_or(batch IS NULL) AS is_archived"),
                F.expr("min(struct(arrived_at, batch)).batch = max(batch) AS is_news"),
            )
        )
        return visitors.filter("is_news AND NOT is_archived")

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        self._visitors.put(self._ranges.locate(batch_df), epoch)

    def result(self) -> DataFrame:
        """Return the new visitors detected so far."""
        return self._visitors.read()
