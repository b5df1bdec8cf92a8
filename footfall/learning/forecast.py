"""Hourly visitor forecasting based on daily and weekly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR
from footfall.reports.audience import count_visitors
from footfall.storage.scratch import checkpoint_with_metrics

WEEK_HOURS = 7 * 24

# Hourly visitor counts are clipped at about this multiple of the median for that hour of day.
_SPIKE_FACTOR = 2
# Weekly exponential decay factors for the seasonal and level components.
_SEASONAL_DECAY = 0.8
_LEVEL_DECAY = 0.2
# Weeks of observations an hour of the week needs to outweigh the seasonal prior.
_PRIOR_WEEKS = 2


def backtest_last_week(requests: DataFrame) -> DataFrame:
    """Return actual ``visitors`` for each of the log's last 168 hours and a ``forecast`` from earlier data.

    The result is empty unless the log spans more than a week.
    """
    hourly = requests.groupBy(F.floor(F.col("second") / HOUR).alias("hour")).agg(
        count_visitors()
    )
    hourly, bounds = checkpoint_with_metrics(
        hourly, first=F.min("hour"), last=F.max("hour")
    )
    start, end = (
        (0, 0) if bounds["first"] is None else (bounds["first"], bounds["last"] + 1)
    )
    cutoff = end - WEEK_HOURS if end - start > WEEK_HOURS else end
    actuals = (
        requests.sparkSession.range(cutoff, end)
        .toDF("hour")
        .join(hourly, "hour", "left")
        .fillna(0)
    )
    backtest = with_forecast(
        actuals, hourly.filter(F.col("hour") < cutoff), start, cutoff
    )
    return backtest.selectExpr(
        f"timestamp_seconds(hour * {HOUR}) AS hour_start", "visitors", "forecast"
    )


def with_forecast(
    hours: DataFrame, history: DataFrame, start: int, end: int
) -> DataFrame:
    """Add ``forecast`` to ``hours`` using ``(hour, visitors)`` history for epoch hours ``[start, end)``.

    The seasonal prior is the hour-of-day mean times a day-of-week factor. Each hour-of-week estimate
    is shrunk towards that prior, less so the more history it has, and then scaled to the most recent
    level. Traffic spikes from attacks are clipped first.

    Hours missing from ``history`` count as zero visitors. Weights are summed as a closed-form geometric
    series, so all history is used and an outlier timestamp centuries in the past adds no computation.
    """
    median_visitors = F.expr(
        "median(nullif(visitors, 0)) OVER (PARTITION BY pmod(hour, 24))"
    )
    observed = history.select(
        F.expr(f"pmod(hour, {WEEK_HOURS}) AS time_of_week"),
        F.least("visitors", _SPIKE_FACTOR * (median_visitors + 1)).alias("visitors"),
        F.expr(f"({end} - 1 - hour) div {WEEK_HOURS} AS age"),
    )
    all_hours = history.sparkSession.range(WEEK_HOURS, numPartitions=1).toDF(
        "time_of_week"
    )
    weekly_profile = (
        observed.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("time_of_week")
        .agg(
            F.expr(f"sum(visitors * power({_SEASONAL_DECAY}, age)) AS mass"),
            F.expr(f"sum(visitors * power({_LEVEL_DECAY}, age)) AS recent_mass"),
        )
    )
    week_count = f"floor(({end} - 1 - pmod({end} - 1 - time_of_week, {WEEK_HOURS}) - {start}) / {WEEK_HOURS}) + 1"
    weekly_profile = weekly_profile.withColumns(
        {
            name: F.expr(f"(1 - power({decay}, {week_count})) / (1 - {decay})")
            for name, decay in (
                ("weight", _SEASONAL_DECAY),
                ("recent_weight", _LEVEL_DECAY),
            )
        }
    )

    def weighted_mean_sql(window_spec: str) -> str:
        return f"try_divide(sum(mass) OVER ({window_spec}), sum(weight) OVER ({window_spec}))"

    # These windows cover only 168 rows, one per hour of the week.
    components = weekly_profile.fillna(0).selectExpr(
        "*",
        "try_divide(sum(recent_mass) OVER (), sum(recent_weight) OVER ()) AS recent",
        f"{weighted_mean_sql('')} AS overall",
        f"{weighted_mean_sql('PARTITION BY time_of_week % 24')} AS by_time",
        f"{weighted_mean_sql('PARTITION BY time_of_week div 24')} AS by_day",
    )
    prior = "coalesce(by_time, overall, 0) * coalesce(try_divide(by_day, overall), 1)"
    smoothed = f"(mass + {_PRIOR_WEEKS} * {prior}) / (weight + {_PRIOR_WEEKS})"
    model = components.selectExpr(
        "time_of_week",
        f"{smoothed} * coalesce(try_divide(recent, overall), 1) AS forecast",
    )
    keyed_hours = hours.selectExpr("*", f"pmod(hour, {WEEK_HOURS}) AS time_of_week")
    return keyed_hours.join(F.broadcast(model), "time_of_week").drop("time_of_week")
