"""Screen the streaming feed against moderator verdicts on IP addresses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.fields import extract_ip
from footfall.operators.lookup import LookupTable
from footfall.sources.feeds import MESSAGE_ID_SCHEMA
from footfall.storage.tables import ParquetTable
from footfall.streaming.job import FeedJob


class VerdictScreening(FeedJob):
    """Writes each message once, as passed or blocked, using a point-in-time join against verdicts.

    A message matches the latest decided verdict for its IP as of its arrival time, so verdicts are
    not retroactive and a non-abusive verdict lifts a block. ``read_verdicts`` is called for every
    micro-batch, so new verdicts apply without a restart. Null lines are skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, read_verdicts: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self._read_verdicts = read_verdicts
        self._screened = ParquetTable(
            spark,
            f"{folder}/screened",
            f"{MESSAGE_ID_SCHEMA}, ip string, verdict_id bigint, blocked boolean, line string, epoch bigint",
            ["blocked", "epoch"],
            depth=2,
        )

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        messages = self.first_deliveries(
            batch_df.filter("line IS NOT NULL"),
            epoch,
            extract_ip("line").alias("ip"),
            "line",
        )
        join_condition = F.expr(
            "ip = judged AND arrived_at >= since AND (until IS NULL OR arrived_at < until)"
        )
        joined = LookupTable(self._periods()).join(messages, join_condition, "left")
        screened = joined.withColumns(
            {"blocked": F.expr("abusive IS TRUE"), "epoch": F.lit(epoch)}
        )
        # Overwrite both partitions: a retry may see newer verdicts that move every message from one to the other.
        self._screened.replace(screened, covering=[f"true/{epoch}", f"false/{epoch}"])

    def result(self) -> DataFrame:
        """Return both passed and blocked messages, including their log lines."""
        return self._screened.read().drop("epoch")

    def _periods(self) -> DataFrame:
        """Return each decided verdict with its validity interval, which ends at the IP's next decided verdict."""
        next_reviewed_at = F.lead("reviewed_at").over(
            Window.partitionBy("ip").orderBy("reviewed_at", "verdict_id")
        )
        decided_verdicts = (
            self._read_verdicts()
            .filter("abusive IS NOT NULL")
            .withColumn("until", next_reviewed_at)
        )
        return decided_verdicts.selectExpr(
            "ip AS judged", "verdict_id", "abusive", "reviewed_at AS since", "until"
        )
