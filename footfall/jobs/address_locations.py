"""Visitor IP geolocation table, updated incrementally for each IP range release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.fields import extract_ip, ip_to_long
from footfall.jobs.side_tables import import_ranges, read_ranges
from footfall.operators.lines import compute_and_drop_nulls
from footfall.operators.ranges import RangeIndex, filter_valid_ranges
from footfall.operators.ranking import count_by
from footfall.storage.stores import FileStore
from footfall.storage.tables import ParquetTable


class AddressLocations:
    """A table with one row per IP address and its location in the latest and previous releases.

    The table is partitioned into blocks of ``2^block_bits`` addresses. Applying a release reads and
    rewrites only the partitions in which a range changed. Release numbers must increase. Each release's
    valid ranges and rejected lines are stored under ``releases/<number>``.
    """

    def __init__(self, spark: SparkSession, folder: str, block_bits: int = 26):
        self._folder = folder
        self._block_bits = block_bits
        self._table = ParquetTable(
            spark,
            f"{folder}/address_locations",
            "ip string, num bigint, old_location string, new_location string, release_no bigint, block bigint",
            ["block"],
        )

    def create(
        self, lines_df: DataFrame, release_no: int, range_lines_df: DataFrame
    ) -> None:
        """Geolocate and store every IP address in ``lines_df`` using the given release."""

        def geolocate_ips() -> DataFrame:
            ips_df = count_by(
                compute_and_drop_nulls(lines_df, ip=extract_ip("line")), "ip"
            )
            ips_df = ips_df.withColumn(
                "block", F.shiftright(ip_to_long("ip"), self._block_bits)
            )
            ranges_df = filter_valid_ranges(
                import_ranges(range_lines_df, self._release(release_no))
            )
            return self._locate(ips_df, ranges_df, release_no).withColumn(
                "old_location", F.col("new_location")
            )

        self._table.change(release_no, geolocate_ips)

    def apply_release(self, release_no: int, range_lines_df: DataFrame) -> None:
        """Recompute locations in the changed blocks. No-op unless the release is newer than the last one."""
        last_release_no = self._table.last_change()

        def recompute_locations() -> DataFrame:
            new_ranges_df = filter_valid_ranges(
                import_ranges(range_lines_df, self._release(release_no))
            )
            old_ranges_df = read_ranges(
                self._table.spark, self._release(last_release_no)
            )
            affected_df = self._table.read(
                self._changed_blocks(old_ranges_df, new_ranges_df)
            )
            affected_df = affected_df.selectExpr(
                "ip", "num", "block", "new_location AS old_location"
            )
            return self._locate(affected_df, new_ranges_df, release_no)

        self._table.change(release_no, recompute_locations)

    def read(self) -> DataFrame:
        """Return each IP address with its ``outcome`` for the latest release: same, gained, lost or moved."""
        old_location_sql = f"IF(release_no = {self._table.last_change()}, old_location, new_location) AS old_location"
        outcome = F.expr("""CASE WHEN old_location <=> new_location THEN 'same'
                    WHEN old_location IS NULL THEN 'gained'
                    WHEN new_location IS NULL THEN 'lost'
                    ELSE 'moved' END""")
        return (
            self._table.read()
            .selectExpr("ip", "num", old_location_sql, "new_location")
            .withColumn("outcome", outcome)
        )

    def _release(self, release_no: int) -> FileStore:
        return FileStore(f"{self._folder}/releases/{release_no}")

    def _changed_blocks(
        self, old_ranges_df: DataFrame, new_ranges_df: DataFrame
    ) -> list[int]:
        """Return the blocks that overlap a range present in only one of the two releases.

        The size of the collected result is bounded by the address space.
        """
        diff_df = count_by(
            old_ranges_df.unionByName(new_ranges_df), *new_ranges_df.columns
        ).filter("num = 1")
        bounds = (
            F.shiftright(bound, self._block_bits) for bound in ("start_num", "end_num")
        )
        return [
            block
            for (block,) in diff_df.select(F.explode(F.sequence(*bounds)))
            .distinct()
            .collect()
        ]

    @staticmethod
    def _locate(ips_df: DataFrame, ranges_df: DataFrame, release_no: int) -> DataFrame:
        geolocated_df = (
            RangeIndex(ranges_df)
            .locate(ips_df)
            .withColumnRenamed("location", "new_location")
        )
        return geolocated_df.withColumn(
            "release_no", F.lit(release_no).cast("long")
        ).hint("rebalance", "block")
