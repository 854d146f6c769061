"""Validation, statuses and rollups for the stored health metrics table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.instants import (
    MINUTE,
    floor_to,
    seconds_between,
    shift_timestamp,
)
from tillstream.functions.numbers import is_finite
from tillstream.functions.status import (
    CRITICAL,
    FRESHNESS_THRESHOLDS,
    LATENCY_THRESHOLDS,
    STATUSES,
    WARNING,
)
from tillstream.operators.serving import COUNT, MEAN, P95
from tillstream.operators.skew import first_per_key


def get_latest_per_window(metrics: DataFrame) -> DataFrame:
    """Return the most recently computed row for each window."""
    return first_per_key(metrics, ["window_start"], [F.desc("computed_at")])


def validate(metrics: DataFrame) -> DataFrame:
    """Return the failed row count and pass/fail result for each validation rule.

    A few outliers can push the mean above the p95, so that rule fails only if at least half of all rows violate it.
    """
    violations = _violation_conditions()
    window_counts = metrics.groupBy("window_start").agg(
        F.count("*").alias("total_rows"),
        F.when(F.count("*") > 1, F.count("*")).alias("repeated_window"),
        *(F.count_if(condition).alias(rule) for rule, condition in violations.items()),
    )
    rules = ["repeated_window", *violations]
    totals = window_counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ["total_rows", *rules])
    )
    failed_rows = F.col("failed_rows")
    within_tolerance = (F.col("rule") == "p95_below_avg") & (
        failed_rows * 2 < F.col("total_rows")
    )
    return totals.unpivot("total_rows", rules, "rule", "failed_rows").select(
        "rule",
        "failed_rows",
        "total_rows",
        ((failed_rows == 0) | within_tolerance).alias("passed"),
    )


def daily_rollup(metrics: DataFrame) -> DataFrame:
    """Return each day's volume, volume-weighted mean delay, maximum p95 and window count per status."""
    weight = F.when(F.col(COUNT) > 0, F.col(COUNT))
    valid_weight = F.when(is_finite(F.col(MEAN)), weight)
    status = LATENCY_THRESHOLDS.status(F.col(P95))
    return (
        get_latest_per_window(metrics)
        .groupBy("window_date")
        .agg(
            F.count("*").alias("windows"),
            F.zeroifnull(F.sum(weight)).alias("events_count"),
            (F.sum(valid_weight * F.col(MEAN)) / F.sum(valid_weight)).alias(
                "avg_delay_sec"
            ),
            F.max(P95).alias("worst_p95_sec"),
            *(F.count_if(status == name).alias(f"{name}_windows") for name in STATUSES),
        )
    )


def signal_statuses(metrics: DataFrame) -> DataFrame:
    """Return two status rows per window: freshness as of `computed_at`, and latency."""
    signals = {
        "freshness": (
            seconds_between("latest_event_ts_seen", "computed_at"),
            FRESHNESS_THRESHOLDS,
        ),
        "latency": (F.col(P95), LATENCY_THRESHOLDS),
    }
    signal_structs = [
        F.struct(
            F.lit(name).alias("signal"),
            value.alias("value_sec"),
            thresholds.status(value).alias("status"),
        )
        for name, (value, thresholds) in signals.items()
    ]
    return get_latest_per_window(metrics).select(
        "window_start", F.inline(F.array(signal_structs))
    )


def find_alerts(metrics: DataFrame) -> DataFrame:
    """Return the signals with a warning or critical status."""
    return signal_statuses(metrics).where(F.col("status").isin(WARNING, CRITICAL))


def _violation_conditions() -> dict[str, Column]:
    start = F.col("window_start")
    end = F.col("window_end")
    latest_event_ts = F.col("latest_event_ts_seen")
    return {
        "unaligned_start": start != floor_to(start),
        "wrong_length": end != shift_timestamp(start, MINUTE),
        "missing_value": F.isnull(COUNT)
        | F.isnull(MEAN)
        | F.isnull(P95)
        | latest_event_ts.isNull(),
        "negative_count": F.col(COUNT) < 0,
        "p95_below_avg": (F.col(P95) < F.col(MEAN)) & ~F.isnan(MEAN),
        "latest_outside_window": (latest_event_ts < start) | (latest_event_ts >= end),
        "computed_too_early": F.col("computed_at") < latest_event_ts,
    }
