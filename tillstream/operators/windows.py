"""Time windows shared by batch and streaming queries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import ColumnOrName
from tillstream.functions.instants import (
    MINUTE,
    MINUTES_PER_DAY,
    as_interval,
    floor_to,
    shift_timestamp,
)

# The watermark column of a stream.
STREAM_CLOCK = "_stream_clock"

# Spark's watermark starts at the Unix epoch, so events from a reset clock would be dropped even in the first
# batch. The stream clock is shifted forward by these whole days, which puts every four-digit year after 1970.
CLOCK_OFFSET = timedelta(days=730_000)


def to_stream_clock(timestamp: ColumnOrName) -> Column:
    return shift_timestamp(timestamp, CLOCK_OFFSET)


def from_stream_clock(timestamp: ColumnOrName) -> Column:
    return shift_timestamp(timestamp, -CLOCK_OFFSET)


def with_stream_clock(df: DataFrame, time_column: str) -> DataFrame:
    """Add `STREAM_CLOCK` to a batch DataFrame. A stream already has it from its `TimedInput`."""
    return (
        df
        if df.isStreaming
        else df.withColumn(STREAM_CLOCK, to_stream_clock(time_column))
    )


def aggregate_windows(
    df: DataFrame,
    time_column: str,
    aggregates: Sequence[Column],
    group_by: Sequence[str] = (),
    duration: timedelta = MINUTE,
) -> DataFrame:
    """Aggregate by tumbling window [window_start, window_end) and the `group_by` columns.

    A stream must come from a `TimedInput`; in append mode it emits each window once, when it closes.
    """
    streaming_keys = (
        [F.window(STREAM_CLOCK, as_interval(duration))] if df.isStreaming else []
    )
    start = floor_to(time_column, duration).alias("window_start")
    windows = (
        df.groupBy(start, *streaming_keys, *group_by).agg(*aggregates).drop("window")
    )
    return windows.select(
        "window_start",
        shift_timestamp("window_start", duration).alias("window_end"),
        *windows.columns[1:],
    )


def generate_minute_spine(bounds: DataFrame) -> DataFrame:
    """Generate one row per `minute` index from `first_minute` to `last_minute`, parallelized by day."""
    first = F.col("first_minute")
    last = F.col("last_minute")
    day = F.col("_day")
    days = bounds.where(first <= last).withColumn(
        "_day", F.explode(F.sequence(first, last, F.lit(MINUTES_PER_DAY)))
    )
    minutes = F.sequence(day, F.least(day + (MINUTES_PER_DAY - 1), last))
    return days.repartition("_day").select(F.explode(minutes).alias("minute"))
