"""Time bucketing based on epoch seconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    value = F.col(value) if isinstance(value, str) else value
    return value - F.pmod(value, F.lit(step))


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its time bucket of length ``period_seconds``."""
    return F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds(timestamp), period_seconds)
    )
