"""Per-store producer metrics. High-volume stores are pre-aggregated before any shuffle."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.instants import (
    HOUR,
    as_interval,
    to_micros,
    period_index,
    seconds_elapsed,
)
from tillstream.functions.status import (
    FRESHNESS_THRESHOLDS,
    LATENCY_THRESHOLDS,
    SLOW_DELAY_SEC,
)
from tillstream.operators.histograms import DELAY, event_count, group_delays, percentile
from tillstream.operators.windows import (
    STREAM_CLOCK,
    from_stream_clock,
    with_stream_clock,
)
from tillstream.sources.workspace import materialize

SESSION_GAP = timedelta(minutes=30)


def daily_service_levels(silver: DataFrame) -> DataFrame:
    """Compute the on-time share, p95 delay, latency status and rank (worst first) per date and store."""
    metrics = materialize(
        group_delays(silver, ["event_date", "store_id"]).agg(
            event_count().alias("events_count"),
            (event_count(F.col(DELAY) < SLOW_DELAY_SEC) / event_count()).alias(
                "on_time_share"
            ),
            percentile(95).alias("p95_delay_sec"),
            LATENCY_THRESHOLDS.status(percentile(95)).alias("status"),
        )
    )
    # Rank the distinct values to avoid sorting all of a date's stores in a single task.
    rank_keys = ["event_date", "p95_delay_sec"]
    window = (
        Window.partitionBy("event_date")
        .orderBy(F.desc("p95_delay_sec"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (F.zeroifnull(F.sum("count").over(window)) + 1).cast("int")
    ranks = (
        metrics.groupBy(rank_keys).count().select(*rank_keys, rank.alias("worst_rank"))
    )
    return metrics.join(ranks, rank_keys).select(*metrics.columns, "worst_rank")


def find_outages(silver: DataFrame, min_duration: timedelta = HOUR) -> DataFrame:
    """Find each store's event gaps of at least `min_duration`. An ongoing outage has a null `resumed_at`.

    Such a gap cannot fit inside a period of that length, so only each period's first and last events are needed.
    """
    periods = materialize(
        silver.groupBy(
            "store_id", period_index("event_ts", min_duration).alias("period")
        ).agg(
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("silent_from"),
        )
    )
    window = Window.partitionBy("store_id").orderBy("period")
    outage_end = F.coalesce("resumed_at", periods.select(F.max("silent_from")).scalar())
    return (
        periods.withColumn("resumed_at", F.lead("first_event_ts").over(window))
        .where(
            F.unix_micros(outage_end) - F.unix_micros("silent_from")
            >= to_micros(min_duration)
        )
        .withColumn("silent_sec", seconds_elapsed("silent_from", outage_end))
        .select("store_id", "silent_from", "resumed_at", "silent_sec")
    )


def activity_sessions(silver: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each store's events with an inactivity timeout of `gap`. Supports batch and streaming."""
    session = F.session_window(STREAM_CLOCK, as_interval(gap))
    sessions = (
        with_stream_clock(silver, "event_ts")
        .groupBy("store_id", session)
        .agg(F.count("*").alias("events_count"), F.max(DELAY).alias("max_delay_sec"))
    )
    bounds = [
        from_stream_clock(F.col("session_window")[bound]).alias(f"session_{bound}")
        for bound in ("start", "end")
    ]
    return sessions.select("store_id", *bounds, "events_count", "max_delay_sec")


def get_latest_events(silver: DataFrame) -> DataFrame:
    """Return each store's event count, latest event and last ingestion time. Supports batch and streaming."""
    latest = F.max(F.struct("event_ts", "event_id"))
    return silver.groupBy("store_id").agg(
        F.count("*").alias("events_count"),
        latest["event_ts"].alias("latest_event_ts"),
        latest["event_id"].alias("latest_event_id"),
        F.max("_ingest_ts").alias("last_ingest_ts"),
    )


def classify_freshness(
    latest_events: DataFrame, now: Column | None = None
) -> DataFrame:
    """Classify the freshness of `get_latest_events` rows as of `now`, by default the last ingestion from any store."""
    now = latest_events.select(F.max("last_ingest_ts")).scalar() if now is None else now
    return (
        latest_events.withColumn(
            "freshness_gap_sec", seconds_elapsed("latest_event_ts", now)
        )
        .withColumn("status", FRESHNESS_THRESHOLDS.status(F.col("freshness_gap_sec")))
        .drop("last_ingest_ts")
    )
