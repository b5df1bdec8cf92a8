"""Streaming flood detection: per-IP bans and suspect IPs during traffic surges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE, floor_to_multiple
from footfall.functions.fields import extract_ip
from footfall.operators.lines import compute_and_drop_nulls
from footfall.operators.ranking import count_by, top_k, sum_counts_by
from footfall.reports.traffic import TOP_ADDRESSES
from footfall.storage.timeline import TimePartitionedTable, expand_time_ranges
from footfall.streaming.job import FeedJob


class _IpRateJob(FeedJob):
    """Base class for jobs that count messages per IP and *tick*, a 10-second tumbling window of arrival time."""

    grain_seconds = 10

    def _record_ticks(
        self, batch_df: DataFrame, epoch: int
    ) -> tuple[TimePartitionedTable, list[range]]:
        messages = self.first_deliveries(
            compute_and_drop_nulls(batch_df, ip=extract_ip("line")), epoch, "ip"
        )
        tick = floor_to_multiple(
            F.unix_seconds("arrived_at"), self.grain_seconds
        ).alias("tick")
        counts = count_by(messages, "ip", tick).withColumn(
            "batch_start", F.timestamp_seconds("tick")
        )
        return self.record("counts", counts, epoch, "batch_start")


class FloodBans(_IpRateJob):
    """Ban an IP at the end of any 10-second window in which it sends at least ``threshold`` messages.

    A ban lasts ``ban_seconds``. Floods during a ban neither extend it nor start another, so each
    ban depends on the previous one. A micro-batch therefore keeps the bans that start at or before its
    earliest tick and recomputes the later ones; on a live stream that covers the last few minutes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = 10,
        ban_seconds: int = 5 * MINUTE,
    ):
        super().__init__(spark, folder, threshold=threshold, ban_seconds=ban_seconds)
        if ban_seconds <= 0 or ban_seconds % self.grain_seconds:
            raise ValueError(
                f"ban_seconds must be a positive multiple of {self.grain_seconds}"
            )
        self._threshold = threshold
        self._ban_seconds = ban_seconds
        self._bans = self.timeline(
            "bans",
            "ip string, banned_at timestamp, trigger_num bigint, blocked_num bigint",
            "banned_at",
        )

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        if epoch <= self._bans.last_change():
            return
        journal, time_ranges = self._record_ticks(batch_df, epoch)
        if not time_ranges:
            return
        first_tick = time_ranges[0].start
        active_slots = self._bans.slots_since(first_tick - self._ban_seconds)
        tick_ranges = [
            range(max(slot.start, first_tick), slot.stop)
            for slot in journal.slots_since(first_tick)
        ]
        affected_slots = active_slots + self._bans.slots_for(
            expand_time_ranges(tick_ranges, after=self.grain_seconds)
        )
        recompute_from = min(slot.start for slot in affected_slots)

        def recompute_bans() -> DataFrame:
            tick_counts = sum_counts_by(
                journal.read(journal.slots_since(recompute_from)), "ip", "tick"
            )
            existing_bans = self._bans.read(active_slots).selectExpr(
                "ip", "unix_seconds(banned_at) AS start", "trigger_num"
            )
            retained_bans = existing_bans.filter(F.col("start") <= first_tick)
            floods = tick_counts.filter(
                (F.col("tick") >= first_tick) & (F.col("num") >= self._threshold)
            )
            floods = floods.select("ip", F.col("tick") + self.grain_seconds, "num")
            return self._count_blocked(
                self._impose(retained_bans.union(floods)), tick_counts
            )

        self._bans.change(epoch, recompute_bans, affected_slots)

    def result(self) -> DataFrame:
        """Return one row per ban, including active bans, with the number of messages it would have blocked."""
        return self._bans.rows()

    def _impose(self, candidates: DataFrame) -> DataFrame:
        """Keep each candidate ``(ip, start, trigger_num)`` whose flood falls outside the last accepted ban.

        An IP has at most one candidate per recomputed 10-second window, regardless of its message volume.
        """
        candidates_by_ip = candidates.groupBy("ip").agg(
            F.sort_array(F.collect_list(F.struct("start", "trigger_num"))).alias(
                "proposals"
            )
        )
        return candidates_by_ip.selectExpr(
            "ip",
            f"""inline(aggregate(proposals, slice(proposals, 1, 1), (bans, next) ->
                    IF(next.start > element_at(bans, -1).start + {self._ban_seconds},
                       concat(bans, array(next)), bans)))""",
        )

    def _count_blocked(self, bans: DataFrame, tick_counts: DataFrame) -> DataFrame:
        banned_ticks = F.expr(
            f"explode(sequence(start, start + {self._ban_seconds - 1}, {self.grain_seconds}))"
        )
        blocked = bans.withColumn("tick", banned_ticks).join(
            tick_counts, ["ip", "tick"], "left"
        )
        return blocked.groupBy(
            "ip", F.timestamp_seconds("start").alias("banned_at"), "trigger_num"
        ).agg(F.expr("coalesce(sum(num), 0) AS blocked_num"))


class SurgeSuspects(_IpRateJob):
    """Report the top ``k`` IPs in each 10-second window whose message count exceeds ``factor`` times the baseline.

    The baseline is the mean count of the non-empty windows in the preceding five minutes; a window
    with no baseline is never a surge. Messages without an IP are ignored.
    """

    baseline_seconds = 5 * MINUTE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        factor: int = 3,
        k: int = TOP_ADDRESSES,
    ):
        super().__init__(spark, folder, factor=factor)
        self._factor = factor
        self._k = k
        self._suspects = self.timeline(
            "surge_suspects",
            "batch_start timestamp, ip string, num bigint, batch_num bigint, rank_no bigint",
            "batch_start",
        )

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        journal, time_ranges = self._record_ticks(batch_df, epoch)
        affected_slots = journal.stored_slots(
            expand_time_ranges(time_ranges, after=self.baseline_seconds)
        )
        surges = self._surges(
            journal.read_around(
                expand_time_ranges(affected_slots, before=self.baseline_seconds)
            )
        )
        ip_counts = sum_counts_by(
            journal.read(affected_slots), "batch_start", "tick", "ip"
        )
        suspects = top_k(ip_counts, self._k, [F.desc("num"), "ip"], ["tick"]).join(
            surges, "tick"
        )
        # Late messages can raise the baseline and retract a previously detected surge.
        self._suspects.put(suspects, affected_slots, emptying=True)

    def result(self) -> DataFrame:
        """Return the suspect IPs with their message counts and the window total, ``batch_num``."""
        return self._suspects.rows()

    def _surges(self, counts: DataFrame) -> DataFrame:
        """Return ``(tick, batch_num)`` per surge. Each total is replicated to the ticks whose baseline includes it."""
        offsets_expr = f"explode(sequence(0, {self.baseline_seconds}, {self.grain_seconds})) AS later"
        totals = sum_counts_by(counts, "tick").selectExpr("*", offsets_expr)
        totals_with_baseline = totals.groupBy(F.expr("tick + later AS tick")).agg(
            F.expr("sum(num) FILTER (WHERE later = 0) AS batch_num"),
            F.expr("sum(num) FILTER (WHERE later > 0) AS earlier_num"),
            F.expr("count_if(later > 0) AS earlier_ticks"),
        )
        surges = totals_with_baseline.filter(
            f"batch_num * earlier_ticks > {self._factor} * earlier_num"
        )
        return surges.select("tick", "batch_num")
