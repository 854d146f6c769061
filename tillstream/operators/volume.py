"""Per-minute event volume reports: gaps, spikes, backlog and freshness.

Each report first aggregates to one row per minute, so later steps scale only with the time range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.instants import (
    MINUTES_PER_DAY,
    floor_to,
    period_index,
    period_start,
    seconds_elapsed,
)
from tillstream.functions.status import FRESHNESS_THRESHOLDS
from tillstream.operators.running import running_max, running_sum
from tillstream.operators.windows import generate_minute_spine
from tillstream.sources.workspace import materialize


def find_gaps(df: DataFrame, time_column: str = "event_ts") -> DataFrame:
    """Find runs of consecutive empty minutes between the first and last minutes with data."""
    minutes = materialize(
        df.select(period_index(time_column).alias("minute")).distinct()
    )
    minute = F.col("minute")
    previous = F.col("previous")
    return (
        running_max(
            minutes,
            "minute",
            "minute",
            "previous",
            MINUTES_PER_DAY,
            strictly_before=True,
        )
        .where(minute > previous + 1)
        .select(
            period_start(previous + 1).alias("gap_start"),
            period_start(minute).alias("gap_end"),
            (minute - previous - 1).alias("missing_minutes"),
        )
    )


def detect_spikes_and_drops(
    silver: DataFrame, lookback_minutes: int = 30, factor: int = 3, min_events: int = 5
) -> DataFrame:
    """Find minutes, including empty ones, whose volume is `factor` times above or below the trailing mean.

    The larger of the two must reach `min_events` to avoid alerts during low traffic. Each count is exploded
    to the minutes whose lookback window includes it, which avoids a sort and skips long gaps.
    """
    counts = materialize(
        silver.groupBy(period_index("event_ts").alias("minute")).count()
    )
    first_minute, last_minute = (
        counts.select(agg_func("minute")).scalar() for agg_func in (F.min, F.max)
    )
    offset = F.col("ahead")
    events = F.col("events_count")
    lookback_sum = F.col("events_before")
    is_spike = (events >= min_events) & (
        events * lookback_minutes >= lookback_sum * factor
    )
    is_drop = (lookback_sum >= min_events * lookback_minutes) & (
        events * lookback_minutes * factor <= lookback_sum
    )
    return (
        counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(lookback_minutes)))
        )
        .groupBy((F.col("minute") + offset).alias("minute"))
        .agg(
            F.sum(F.when(offset == 0, F.col("count")).otherwise(0)).alias(
                "events_count"
            ),
            F.sum(F.when(offset > 0, F.col("count")).otherwise(0)).alias(
                "events_before"
            ),
        )
        .where(
            F.col("minute").between(first_minute + lookback_minutes, last_minute)
            & (is_spike | is_drop)
        )
        .select(
            period_start(F.col("minute")).alias("window_start"),
            events,
            (lookback_sum / lookback_minutes).alias("baseline"),
            F.when(is_spike, "spike").otherwise("drop").alias("kind"),
        )
    )


def compute_backlog(silver: DataFrame) -> DataFrame:
    """Count the events produced and ingested in each minute, and those still in flight at its end."""
    event_minute = period_index("event_ts")
    ingest_minute = period_index("_ingest_ts")
    backlog_delta = (ingest_minute > event_minute).cast("int")
    changes = F.stack(
        F.lit(2),
        event_minute,
        F.lit(True),
        backlog_delta,
        ingest_minute,
        F.lit(False),
        -backlog_delta,
    )
    minutes = (
        silver.select(changes.alias("minute", "is_production", "change"))
        .groupBy("minute")
        .agg(
            F.count_if("is_production").alias("produced"),
            F.count_if(~F.col("is_production")).alias("ingested"),
            F.sum("change").alias("change"),
        )
    )
    return running_sum(
        materialize(minutes), "change", "minute", "backlog", MINUTES_PER_DAY
    ).select(
        period_start(F.col("minute")).alias("window_start"),
        "produced",
        "ingested",
        "backlog",
    )


def freshness_by_minute(silver: DataFrame) -> DataFrame:
    """Compute point-in-time freshness at each minute boundary between the first and last ingestion."""
    ingest_minute = period_index("_ingest_ts")
    next_check = ingest_minute + (F.col("_ingest_ts") > floor_to("_ingest_ts")).cast(
        "int"
    )
    arrivals = materialize(
        silver.groupBy(next_check.alias("minute")).agg(
            F.max("event_ts").alias("latest"),
            F.max(ingest_minute).alias("arrival_minute"),
        )
    )
    bounds = arrivals.agg(
        F.min("minute").alias("first_minute"),
        F.max("arrival_minute").alias("last_minute"),
    )
    checks = generate_minute_spine(bounds).join(arrivals, "minute", "left")
    return (
        running_max(checks, "latest", "minute", "latest_event_ts_seen", MINUTES_PER_DAY)
        .select(period_start(F.col("minute")).alias("check_ts"), "latest_event_ts_seen")
        .withColumn(
            "freshness_gap_sec", seconds_elapsed("latest_event_ts_seen", "check_ts")
        )
        .withColumn("status", FRESHNESS_THRESHOLDS.status(F.col("freshness_gap_sec")))
    )
