"""Ingestion latency metrics: distribution, tail latency, incidents and drift. All percentiles are exact."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillstream.functions.instants import (
    HOUR,
    MINUTES_PER_DAY,
    as_interval,
    floor_to,
    period_index,
    period_start,
)
from tillstream.functions.status import (
    CRITICAL,
    LATENCY_THRESHOLDS,
    SLOW_DELAY_SEC,
    WARNING,
)
from tillstream.operators.histograms import (
    DELAY,
    event_count,
    group_delays,
    mean_delay,
    percentile,
)
from tillstream.operators.running import running_sum
from tillstream.operators.skew import join_lookup
from tillstream.operators.windows import (
    STREAM_CLOCK,
    aggregate_windows,
    from_stream_clock,
    with_stream_clock,
)
from tillstream.sources.workspace import materialize

ROLLING_STEP = timedelta(minutes=5)


def delay_bucket_shares(silver: DataFrame) -> DataFrame:
    """Return the share of events in each non-empty delay bucket, per minute."""
    return (
        silver.groupBy(floor_to("event_ts").alias("window_start"), "delay_bucket")
        .agg(F.count("*").alias("events_count"))
        .withColumn(
            "window_events",
            F.sum("events_count").over(Window.partitionBy("window_start")),
        )
        .withColumn("share", F.col("events_count") / F.col("window_events"))
    )


def p95_to_mean_ratio(silver: DataFrame) -> DataFrame:
    """Compare the p95 and mean delay per minute. The ratio is null unless the mean is positive."""
    mean = F.col("avg_delay_sec")
    p95 = F.col("p95_delay_sec")
    return (
        _group_delays_by_minute(silver)
        .agg(
            event_count().alias("events_count"),
            mean_delay().alias("avg_delay_sec"),
            percentile(95).alias("p95_delay_sec"),
        )
        .withColumns({"gap_sec": p95 - mean, "ratio": F.when(mean > 0, p95 / mean)})
    )


def find_incidents(silver: DataFrame) -> DataFrame:
    """Group consecutive minutes whose p95 delay is at or above the warning threshold into incidents."""
    slow_minutes = materialize(
        _group_delays_by_minute(silver)
        .agg(event_count().alias("events"), percentile(95).alias("p95"))
        .where(F.col("p95") >= LATENCY_THRESHOLDS.warning)
        .withColumns({"minute": period_index("window_start"), "one": F.lit(1)})
    )
    numbered = running_sum(slow_minutes, "one", "minute", "serial", MINUTES_PER_DAY)
    return (
        numbered.groupBy((F.col("minute") - F.col("serial")).alias("run"))
        .agg(
            period_start(F.min("minute")).alias("incident_start"),
            period_start(F.max("minute") + 1).alias("incident_end"),
            F.count("*").alias("slow_minutes"),
            F.sum("events").alias("events_count"),
            F.max("p95").alias("peak_p95_sec"),
            LATENCY_THRESHOLDS.status(F.max("p95")).alias("severity"),
        )
        .drop("run")
    )


def alerts_by_minute(silver: DataFrame) -> DataFrame:
    """Return the minutes whose p95 delay is at or above the warning threshold. Supports batch and streaming.

    The p95 reaches a threshold if and only if more than 5% of the events do, so three counters are enough.
    """

    def count_col_name(threshold: int) -> str:
        return f"events_from_{threshold}s"

    def p95_reaches(threshold: int) -> Column:
        return F.col(count_col_name(threshold)) * 20 > F.col("events_count")

    thresholds = (LATENCY_THRESHOLDS.warning, LATENCY_THRESHOLDS.critical)
    counts = [
        F.count_if(F.col(DELAY) >= threshold).alias(count_col_name(threshold))
        for threshold in thresholds
    ]
    status = F.when(p95_reaches(LATENCY_THRESHOLDS.critical), CRITICAL).otherwise(
        WARNING
    )
    return (
        aggregate_windows(
            silver, "event_ts", [F.count("*").alias("events_count"), *counts]
        )
        .where(p95_reaches(LATENCY_THRESHOLDS.warning))
        .select(
            "window_start",
            "window_end",
            status.alias("status"),
            "events_count",
            *map(count_col_name, thresholds),
        )
    )


def rolling_health(
    silver: DataFrame, length: timedelta = HOUR, step: timedelta = ROLLING_STEP
) -> DataFrame:
    """Aggregate volume and delay per channel over sliding windows. Supports batch and streaming."""
    window = F.window(STREAM_CLOCK, as_interval(length), as_interval(step))
    window_metrics = (
        with_stream_clock(silver, "event_ts")
        .groupBy(window, "channel")
        .agg(
            F.count("*").alias("events_count"),
            F.avg(DELAY).alias("avg_delay_sec"),
            F.max(DELAY).alias("max_delay_sec"),
            F.count_if(F.col(DELAY) >= SLOW_DELAY_SEC).alias("slow_events"),
        )
    )
    bounds = [
        from_stream_clock(F.col("window")[bound]).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return window_metrics.select(*bounds, "*").drop("window")


def compute_delay_drift(silver: DataFrame) -> DataFrame:
    """Compute the least-squares slope of the hourly median delay per date and channel.

    The sums are integers, so a constant median has a slope of exactly 0. The slope is null for a single hour.
    """
    medians = group_delays(silver, ["event_date", "channel", "event_hour"]).agg(
        percentile(50).alias("median")
    )
    hour_count = F.count("*")
    hour = F.col("event_hour").cast("long")
    median = F.col("median")
    covariance = hour_count * F.sum(hour * median) - F.sum(hour) * F.sum(median)
    variance = hour_count * F.sum(hour * hour) - F.sum(hour) * F.sum(hour)
    return medians.groupBy("event_date", "channel").agg(
        hour_count.alias("hours_seen"),
        F.try_divide(covariance, variance).alias("slope_sec_per_hour"),
        F.min(median).alias("min_median_sec"),
        F.max(median).alias("max_median_sec"),
    )


def find_outliers(silver: DataFrame) -> DataFrame:
    """Return events whose delay exceeds the p99 for their date, with lineage columns."""
    daily_p99 = group_delays(silver, ["event_date"]).agg(
        percentile(99).alias("day_p99_sec")
    )
    return (
        join_lookup(silver, daily_p99, ["event_date"])
        .where(F.col(DELAY) > F.col("day_p99_sec"))
        .select(
            "event_id",
            "event_date",
            "store_id",
            "channel",
            "_source_file",
            DELAY,
            "day_p99_sec",
        )
    )


def _group_delays_by_minute(silver: DataFrame) -> GroupedData:
    return group_delays(
        silver.withColumn("window_start", floor_to("event_ts")), ["window_start"]
    )
