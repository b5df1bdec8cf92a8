"""Time-partitioned tables with a single layout for both backfills and streaming.

Rows are partitioned by ``hour`` and then by ``slot``, both in epoch seconds. A slot is identified by its
end time and starts where the previous slot ends. A write past an hour's last slot creates one new slot,
just long enough to cover it. A backfill therefore writes whole hours at once, a stream adds a short
slot per micro-batch, and a late row only requires rewriting the slot that contains it.

A *time range* is a ``range`` of epoch seconds.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.clock import HOUR, floor_to_multiple
from footfall.storage.paths import SharedPath
from footfall.storage.tables import ParquetTable

TIME_PARTITION_COLUMNS = ["hour", "slot"]

# Above this many hours, listing the hour partitions takes fewer file system calls than probing each one.
_MAX_HOURS_TO_PROBE = 48


def expand_time_ranges(
    time_ranges: Iterable[range], before: int = 0, after: int = 0
) -> list[range]:
    """Extend each time range by ``before`` seconds at the start and ``after`` seconds at the end."""
    return [
        range(time_range.start - before, time_range.stop + after)
        for time_range in time_ranges
    ]


class TimePartitionedTable:
    """A table partitioned into slots by the timestamp in ``time_column``.

    ``subpartition_by`` names columns of ``schema`` that further partition each slot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_column: str,
        subpartition_by: Sequence[str] = (),
    ):
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table_schema = StructType(
            [*data_schema, *StructType.fromDDL("hour bigint, slot bigint")]
        )
        self._table = ParquetTable(
            spark,
            path,
            table_schema,
            [*TIME_PARTITION_COLUMNS, *subpartition_by],
            depth=len(TIME_PARTITION_COLUMNS),
        )
        self._newest = SharedPath(spark, f"{path}/_newest_hour")
        self._time = time_column

    def slots_for(self, time_ranges: Iterable[range]) -> list[range]:
        """Return the target slots for ``time_ranges``: existing ones, plus new ones after each hour's last slot."""
        return self._slots(time_ranges, open_new=True)

    def stored_slots(self, time_ranges: Iterable[range]) -> list[range]:
        """Return the existing slots that overlap ``time_ranges``. Only the hours they cover are listed."""
        return self._slots(time_ranges, open_new=False)

    def slots_since(self, start_second: int) -> list[range]:
        """Return the existing slots that contain or follow ``start_second``."""
        first_hour = start_second - start_second % HOUR
        latest_hour = self._newest_hour()
        if latest_hour is None or latest_hour - first_hour > _MAX_HOURS_TO_PROBE * HOUR:
            hours = [
                hour
                for hour in map(int, self._table.partitions())
                if hour >= first_hour
            ]
        else:
            hours = range(first_hour, latest_hour + 1, HOUR)
        return self.stored_slots(
            range(max(hour, start_second), hour + HOUR) for hour in hours
        )

    def read(self, slots: Iterable[range] | None = None) -> DataFrame:
        """Read the whole table, or only the given slots, including the ``hour`` and ``slot`` columns."""
        return self._table.read(None if slots is None else map(_slot_partition, slots))

    def read_around(self, time_ranges: Iterable[range]) -> DataFrame:
        """Read every slot that overlaps ``time_ranges``, including its rows outside those ranges."""
        return self.read(self.stored_slots(time_ranges))

    def rows(self) -> DataFrame:
        """Read all rows, without the time partition columns."""
        return self.read().drop(*TIME_PARTITION_COLUMNS)

    def put(
        self, df: DataFrame, slots: Sequence[range], emptying: bool = False
    ) -> None:
        """Write the rows of ``df`` that fall in ``slots``, overwriting their partitions.

        If ``emptying`` is set, slots that receive no rows are truncated.
        """
        if slots:
            self._open(slots)
            self._table.replace(
                self._within(df, slots), map(_slot_partition, slots) if emptying else ()
            )

    def change(
        self,
        version: int,
        compute_rows: Callable[[], DataFrame],
        slots: Sequence[range],
    ) -> None:
        """Overwrite ``slots``, exactly once, with rows derived from this table; see :meth:`ParquetTable.change`."""
        self._open(slots)
        self._table.change(
            version,
            lambda: self._within(compute_rows(), slots),
            map(_slot_partition, slots),
        )

    def last_change(self) -> int:
        return self._table.last_change()

    def _slots(self, time_ranges: Iterable[range], open_new: bool) -> list[range]:
        ranges_by_hour, slots = defaultdict(list), []
        for time_range in time_ranges:
            for hour in range(
                time_range.start - time_range.start % HOUR, time_range.stop, HOUR
            ):
                ranges_by_hour[hour].append(time_range)
        hours_to_probe = (
            set(map(int, self._table.partitions()))
            if len(ranges_by_hour) > _MAX_HOURS_TO_PROBE
            else ranges_by_hour
        )
        for hour, hour_ranges in sorted(ranges_by_hour.items()):
            bounds = [
                hour,
                *sorted(
                    map(
                        int,
                        self._table.partitions(hour) if hour in hours_to_probe else (),
                    )
                ),
            ]
            end = min(max(time_range.stop for time_range in hour_ranges), hour + HOUR)
            if open_new and end > bounds[-1]:
                bounds.append(end)
            slots += [
                range(start, stop)
                for start, stop in pairwise(bounds)
                if any(
                    time_range.start < stop and start < time_range.stop
                    for time_range in hour_ranges
                )
            ]
        return slots

    def _within(self, df: DataFrame, slots: Sequence[range]) -> DataFrame:
        sorted_slots = sorted(set(slots), key=lambda slot: slot.start)
        slot = F.expr(
            f"explode(array({_slot_search_sql(f'unix_seconds({self._time})', sorted_slots)}))"
        )
        assigned_df = (
            df.drop(*TIME_PARTITION_COLUMNS)
            .withColumn("slot", slot)
            .filter("slot IS NOT NULL")
        )
        return assigned_df.withColumn(
            "hour", floor_to_multiple(F.col("slot") - 1, HOUR)
        )

    def _newest_hour(self) -> int | None:
        marker_text = self._newest.read_text() if self._newest.exists() else ""
        return int(marker_text) if marker_text else None

    def _open(self, slots: Sequence[range]) -> None:
        """Persist the latest slot's bounds, even if it receives no rows, and record its hour before any write."""
        self._table.create(_slot_partition(max(slots, key=lambda slot: slot.start)))
        hour = max(slot.start for slot in slots) // HOUR * HOUR
        recorded_hour = self._newest_hour()
        if recorded_hour is None:
            self._newest.write_text(
                str(max([hour, *map(int, self._table.partitions())]))
            )
        elif hour > recorded_hour:
            self._newest.write_text(str(hour))


def _slot_partition(slot: range) -> str:
    return f"{slot.start // HOUR * HOUR}/{slot.stop}"


def _slot_search_sql(time_expr: str, slots: Sequence[range]) -> str:
    """Build SQL that binary-searches the sorted ``slots`` for ``time_expr``, yielding null if none contains it."""
    if len(slots) == 1:
        return f"IF({time_expr} >= {slots[0].start} AND {time_expr} < {slots[0].stop}, {slots[0].stop}L, NULL)"
    middle = len(slots) // 2
    left_sql = _slot_search_sql(time_expr, slots[:middle])
    right_sql = _slot_search_sql(time_expr, slots[middle:])
    return f"IF({time_expr} < {slots[middle].start}, {left_sql}, {right_sql})"
