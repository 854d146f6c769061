"""Gold table definitions: metrics per event-time window.

Events are first pre-aggregated into *cells*: one count per window, delay bucket and delay. Every table
is a small rollup of those cells, so Silver is read and shuffled only once, percentiles are exact, and
streaming and batch jobs produce the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.functions.instants import HOUR, MINUTE, utc_date
from tillstream.functions.status import DELAY_BUCKETS
from tillstream.operators.histograms import (
    DELAY,
    FREQUENCY,
    event_count,
    group_histogram,
    mean_delay,
    percentile,
)
from tillstream.operators.windows import aggregate_windows

BUCKET = "delay_bucket"
WINDOW_COLUMNS = ("window_start", "window_end")


def pre_aggregate(
    events: DataFrame,
    grain: Sequence[str] = (BUCKET, DELAY),
    length: timedelta = MINUTE,
) -> DataFrame:
    """Return the event count and latest event timestamp, grouped by window and the `grain` columns."""
    aggregates = [
        F.count("*").alias(FREQUENCY),
        F.max("event_ts").alias("latest_event_ts"),
    ]
    return aggregate_windows(events, "event_ts", aggregates, grain, length)


@dataclass(frozen=True, eq=False)
class GoldTable:
    """A Gold table definition, including its required pre-aggregation grain and its aggregation function."""

    name: str
    schema: StructType
    grain: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...] = ("window_start",)

    def from_cells(self, window_cells: DataFrame) -> DataFrame:
        return self.aggregate(window_cells).withColumn(
            "window_date", utc_date("window_start")
        )

    def from_events(self, events: DataFrame, length: timedelta = MINUTE) -> DataFrame:
        """Compute the table in batch mode, emitting every window without waiting for a watermark."""
        return self.from_cells(pre_aggregate(events, self.grain, length))


def _aggregate_volume(window_cells: DataFrame) -> DataFrame:
    return window_cells.groupBy(*WINDOW_COLUMNS).agg(
        event_count().alias("events_count")
    )


def _aggregate_delay_buckets(window_cells: DataFrame) -> DataFrame:
    return window_cells.groupBy(*WINDOW_COLUMNS, BUCKET).agg(
        event_count().alias("events_count")
    )


def _aggregate_percentiles(window_cells: DataFrame) -> DataFrame:
    return group_histogram(window_cells, WINDOW_COLUMNS).agg(
        *_percentile_columns(50, 90, 99)
    )


def _aggregate_health_metrics(window_cells: DataFrame) -> DataFrame:
    return group_histogram(window_cells, WINDOW_COLUMNS).agg(
        event_count().alias("events_valid_count"),
        mean_delay().alias("avg_processing_delay_sec"),
        percentile(95).alias("p95_processing_delay_sec"),
        F.max("latest_event_ts").alias("latest_event_ts_seen"),
        F.current_timestamp().alias("computed_at"),
    )


def _percentile_columns(*percents: int) -> list[Column]:
    return [percentile(percent).alias(f"p{percent}_delay_sec") for percent in percents]


EVENTS = GoldTable(
    "events_per_minute", schemas.EVENTS_PER_MINUTE, (), _aggregate_volume
)
BUCKETS = GoldTable(
    "delay_buckets_per_minute",
    schemas.DELAY_BUCKETS_PER_MINUTE,
    (BUCKET,),
    _aggregate_delay_buckets,
    ("window_start", BUCKET),
)
PERCENTILES = GoldTable(
    "latency_percentiles_per_minute",
    schemas.LATENCY_PERCENTILES_PER_MINUTE,
    (DELAY,),
    _aggregate_percentiles,
)
METRICS = GoldTable(
    "metrics_per_minute",
    schemas.METRICS_PER_MINUTE,
    (DELAY,),
    _aggregate_health_metrics,
)
GOLD_TABLES = (EVENTS, BUCKETS, PERCENTILES, METRICS)


def pre_aggregate_for_tables(
    events: DataFrame, tables: Sequence[GoldTable]
) -> DataFrame:
    """Pre-aggregate events per minute at the coarsest grain that supports all the given tables."""
    return pre_aggregate(
        events, sorted({column for table in tables for column in table.grain})
    )


def aggregate_all_metrics(events: DataFrame, length: timedelta = HOUR) -> DataFrame:
    """Compute the metrics of all four Gold tables in one row per window of the given length."""
    return group_histogram(pre_aggregate(events, length=length), WINDOW_COLUMNS).agg(
        event_count().alias("events_count"),
        *(
            event_count(F.col(BUCKET) == bucket).alias(f"bucket_{bucket}")
            for bucket in DELAY_BUCKETS
        ),
        mean_delay().alias("avg_delay_sec"),
        *_percentile_columns(50, 90, 95, 99),
        F.max("latest_event_ts").alias("latest_event_ts_seen"),
    )
