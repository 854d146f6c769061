"""Measure the data a watermark delay would drop, simulated in batch from arrival order.

A stream compares each row with the maximum event time of the rows that arrived before it: the
*high-water mark* at its `_ingest_ts`. Rows with the same `_ingest_ts` do not affect each other.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.instants import MINUTE, floor_to, to_micros, shift_timestamp
from tillstream.operators.running import running_max
from tillstream.operators.silver import valid_rows
from tillstream.operators.skew import ROW_COUNT, join_lookup, anti_join_large
from tillstream.sources.workspace import materialize

CANDIDATE_LIMITS_MINUTES = (1, 2, 5, 10, 30, 60, 1440)

# Caps the number of timestamps sorted by one task, even if a burst has an arrival every microsecond.
TIMESTAMPS_PER_BLOCK = 100_000


def with_high_water_mark(events: DataFrame) -> DataFrame:
    """Add `high_water_ts`; it is null for the rows that arrived first."""
    arrivals = events.groupBy("_ingest_ts").agg(
        F.max("event_ts").alias("latest"), F.count("*").alias(ROW_COUNT)
    )
    high_water_marks = running_max(
        arrivals.withColumn("position", F.unix_micros("_ingest_ts")),
        value="latest",
        along="position",
        name="high_water_ts",
        block_size=TIMESTAMPS_PER_BLOCK,
        strictly_before=True,
        levels=2,
    )
    return join_lookup(
        events,
        high_water_marks.select("_ingest_ts", "high_water_ts", ROW_COUNT),
        ["_ingest_ts"],
    )


def find_dropped_events(
    bronze: DataFrame, limit: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return the first delivery of each valid event whose deliveries were all at or behind the watermark."""
    events = with_high_water_mark(valid_rows(bronze)).withColumn(
        "watermark", shift_timestamp("high_water_ts", -limit)
    )
    is_late = F.coalesce(F.col("event_ts") <= F.col("watermark"), F.lit(False))
    late_events = (
        events.where(is_late)
        .groupBy("event_id")
        .agg(
            F.min(F.struct("_ingest_ts", "event_ts", "watermark")).alias("first"),
            F.count("*").alias("deliveries"),
        )
        .select(
            "event_id",
            "first.event_ts",
            "first._ingest_ts",
            "first.watermark",
            "deliveries",
        )
    )
    return anti_join_large(late_events, events.where(~is_late), "event_id")


def live_and_replayed_counts(
    silver: DataFrame, limit: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Compare each minute's count of events that arrived before its window closed with its full replay count."""
    arrivals = silver.groupBy(
        "_ingest_ts", floor_to("event_ts").alias("window_start")
    ).agg(F.max("event_ts").alias("event_ts"), F.count("*").alias("events"))
    is_window_closed = shift_timestamp("window_start", MINUTE + limit) <= F.col(
        "high_water_ts"
    )
    live = F.col("live_count")
    replayed = F.col("replay_count")
    return (
        with_high_water_mark(materialize(arrivals))
        .groupBy("window_start")
        .agg(
            F.sum(F.when(is_window_closed, 0).otherwise(F.col("events"))).alias(
                "live_count"
            ),
            F.sum("events").alias("replay_count"),
        )
        .withColumn(
            "status",
            F.when(live == replayed, "same")
            .when(live == 0, "only_replay")
            .otherwise("changed"),
        )
    )


def late_drop_rates(
    silver: DataFrame, limits_minutes: Sequence[int] = CANDIDATE_LIMITS_MINUTES
) -> DataFrame:
    """Return the share of events that each candidate watermark delay would drop, per channel."""
    lag = F.unix_micros("high_water_ts") - F.unix_micros("event_ts")
    late_counts = [
        F.struct(
            F.lit(limit).alias("limit_minutes"),
            F.count_if(lag >= to_micros(limit * MINUTE)).alias("late_events"),
        )
        for limit in limits_minutes
    ]
    return (
        with_high_water_mark(silver)
        .groupBy("channel")
        .agg(F.count("*").alias("events_count"), F.array(late_counts).alias("outcomes"))
        .select("channel", "events_count", F.inline("outcomes"))
        .select("channel", "limit_minutes", "events_count", "late_events")
        .withColumn("late_share", F.col("late_events") / F.col("events_count"))
    )
