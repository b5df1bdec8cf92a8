"""Load the IP range and board lookup tables used by reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.concurrency import run_concurrently
from footfall.operators.boards import BoardLookup, build_board_lookup
from footfall.operators.ranges import (
    RANGE_COLUMNS,
    RangeIndex,
    filter_valid_ranges,
    validate_range_lines,
)
from footfall.sources.files import read_numbered_lines
from footfall.storage.scratch import checkpoint_with_metrics
from footfall.storage.stores import Store

RANGES_TABLE = "ip_ranges"
REJECTED_RANGES_TABLE = "rejected_ip_ranges"


def import_ranges(lines_df: DataFrame, store: Store) -> DataFrame:
    """Validate an IP range file and write its valid and rejected lines to separate tables.

    Use one store per release. Importing a release is idempotent.
    """
    validated_df, release_id = _validate_release(lines_df)
    run_concurrently(
        lines_df.sparkSession,
        lambda: store.put(
            RANGES_TABLE,
            filter_valid_ranges(validated_df),
            RANGE_COLUMNS,
            ["start_num"],
        ),
        lambda: _quarantine_rejected_ranges(validated_df, release_id, store),
    )
    return validated_df


def read_ranges(spark: SparkSession, store: Store) -> DataFrame:
    """Read the valid IP ranges written by :func:`import_ranges`."""
    return store.read(
        spark, RANGES_TABLE, "start_num bigint, end_num bigint, location string"
    )


def load_ranges(spark: SparkSession, path: str, store: Store) -> RangeIndex:
    """Index the valid IP ranges in a TSV file and idempotently quarantine rejected lines in ``store``."""
    validated_df, release_id = _validate_release(read_numbered_lines(spark, path))
    range_index, _ = run_concurrently(
        spark,
        lambda: RangeIndex(filter_valid_ranges(validated_df)),
        lambda: _quarantine_rejected_ranges(validated_df, release_id, store),
    )
    return range_index


def load_boards(spark: SparkSession, path: str) -> BoardLookup:
    """Load the board lookup table from a JSON Lines file."""
    return build_board_lookup(read_numbered_lines(spark, path))


def _validate_release(lines_df: DataFrame) -> tuple[DataFrame, str]:
    """Return the lines with their validation status, and a release ID derived from their content hash."""
    content_hash = F.hex(F.coalesce(F.bit_xor(F.xxhash64("line_no", "line")), F.lit(0)))
    validated_df, metrics = checkpoint_with_metrics(
        validate_range_lines(lines_df), content=content_hash
    )
    return validated_df, f"release-{metrics['content']}"


def _quarantine_rejected_ranges(
    validated_df: DataFrame, release_id: str, store: Store
) -> None:
    store.as_writer(release_id).put(
        REJECTED_RANGES_TABLE,
        validated_df.filter("status != 'ok'"),
        validated_df.columns,
        ["line_no"],
    )
