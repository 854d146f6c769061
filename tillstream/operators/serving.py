"""Views of the stored health metrics table for dashboards and reports.

`now` is always passed in, so that every view is reproducible. An empty table produces empty views.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.instants import DAY, to_micros, seconds_elapsed
from tillstream.functions.status import FRESHNESS_THRESHOLDS, LATENCY_THRESHOLDS

# The dashboard's lookback options in days, and the row limit for its recent rows table.
DASHBOARD_LOOKBACK_DAYS = (1, 3, 7, 14)
RECENT_ROW_COUNT = 100

COUNT = "events_valid_count"
MEAN = "avg_processing_delay_sec"
P95 = "p95_processing_delay_sec"


def get_latest_rows(metrics: DataFrame, limit: int) -> DataFrame:
    """Return the latest rows, newest first. `limit` counts rows, not minutes: windows are not deduplicated."""
    return metrics.orderBy(F.desc("window_start"), F.desc("computed_at")).limit(limit)


def headline(metrics: DataFrame, now: Column) -> DataFrame:
    """Return the latest window's metrics and statuses. A null metric is shown as 0, but its status is unknown."""
    freshness_gap = seconds_elapsed("latest_event_ts_seen", now)
    return get_latest_rows(metrics, 1).select(
        "window_start",
        "window_end",
        "latest_event_ts_seen",
        "computed_at",
        F.zeroifnull(COUNT).alias("events_per_min"),
        F.zeroifnull(MEAN).alias("avg_delay_sec"),
        F.zeroifnull(P95).cast("double").alias("p95_delay_sec"),
        freshness_gap.alias("freshness_gap_sec"),
        FRESHNESS_THRESHOLDS.status(freshness_gap).alias("freshness_status"),
        LATENCY_THRESHOLDS.status(F.col(P95)).alias("latency_status"),
    )


def trend(
    metrics: DataFrame,
    now: Column,
    lookback_days: Sequence[int] = DASHBOARD_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the volume and latency time series for each lookback period, oldest first."""
    return (
        metrics.where(_starts_within(F.lit(max(lookback_days)), now))
        .withColumn("days", F.explode(F.lit(list(lookback_days))))
        .where(_starts_within(F.col("days"), now))
        .select(
            "days",
            "window_start",
            COUNT,
            MEAN,
            P95,
            "latest_event_ts_seen",
            "computed_at",
        )
        .orderBy("days", "window_start")
    )


def recent_rows(
    metrics: DataFrame, now: Column, days: int = 1, limit: int = RECENT_ROW_COUNT
) -> DataFrame:
    """Return the latest `limit` rows within the last `days` days."""
    return get_latest_rows(metrics.where(_starts_within(F.lit(days), now)), limit).drop(
        "window_date"
    )


def delay_series(metrics: DataFrame) -> DataFrame:
    """Return each row's mean delay (rounded to 2 decimals) and p95 delay, oldest first."""
    return metrics.select("window_start", F.round(MEAN, 2).alias(MEAN), P95).orderBy(
        "window_start"
    )


def get_latest_volumes(metrics: DataFrame, limit: int = 60) -> DataFrame:
    return get_latest_rows(metrics, limit).select("window_start", COUNT)


def get_latest_delays_in_minutes_and_hours(
    metrics: DataFrame, limit: int = 60
) -> DataFrame:
    """Return the latest rows' delays in minutes and hours, rounded to 2 decimals."""
    delay_cols = [
        F.round(F.col(name) / seconds, 2).alias(name.removesuffix("sec") + unit)
        for unit, seconds in {"min": 60, "hr": 3600}.items()
        for name in (MEAN, P95)
    ]
    return get_latest_rows(metrics, limit).select("window_start", *delay_cols)


def _starts_within(days: Column, now: Column) -> Column:
    return F.col("window_start") >= F.timestamp_micros(
        F.unix_micros(now) - days * to_micros(DAY)
    )
