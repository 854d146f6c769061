"""Silver-to-Gold aggregation queries.

Streaming queries emit a minute window once they see an event at least 2 minutes past its end, so the latest
windows remain open. Batch queries return all windows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.instants import HOUR
from tillstream.operators import accounting
from tillstream.operators.gold import (
    BUCKETS,
    EVENTS,
    GOLD_TABLES,
    METRICS,
    PERCENTILES,
    GoldTable,
    aggregate_all_metrics,
)
from tillstream.queries import sql_parts as sql
from tillstream.queries.inputs import SILVER_EVENTS, DataDir, lake_from_silver
from tillstream.streaming import gold
from tillstream.streaming.flows import run_flows

_ALL_MINUTES = sql.with_minute_window("silver_events")
_CLOSED_MINUTES = sql.closed_minutes_sql("silver_events")

_VOLUME = "count(*) AS events_count"
_BUCKETS = "delay_bucket, count(*) AS events_count"
_PERCENTILES = ", ".join(
    f"{sql.percentile(percent)} AS p{percent}_delay_sec" for percent in (50, 90, 99)
)


def _table_sql(select_exprs: str, minutes: str) -> str:
    return f"""
SELECT window_start, window_end, {select_exprs}, {sql.utc_date("window_start")} AS window_date FROM {minutes} GROUP BY ALL"""


def _run_gold_stream(
    spark: SparkSession, data_dir: DataDir, tables: Sequence[GoldTable]
) -> dict[str, DataFrame]:
    lake = lake_from_silver(spark, data_dir)
    run_flows(lake, [gold.flow(lake, tables)])
    return {table.name: lake.read_gold(table) for table in tables}


def gold_four_tables_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run the full Gold job and summarize each of its four tables by date partition."""
    return accounting.summarize_gold_partitions(
        _run_gold_stream(spark, data_dir, GOLD_TABLES)
    )


GOLD_FOUR_TABLES_STREAM_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {sql.utc_date("window_start")} AS window_date,
               count(DISTINCT ({key})) AS row_count, {count_expr} AS events_count,
               min(window_start) AS first_window, max(window_start) AS last_window
        FROM {_CLOSED_MINUTES} GROUP BY ALL"""
    for name, key, count_expr in [
        ("events_per_minute", "window_start", "count(*)"),
        ("delay_buckets_per_minute", "window_start, delay_bucket", "count(*)"),
        ("latency_percentiles_per_minute", "window_start", "NULL::BIGINT"),
        ("metrics_per_minute", "window_start", "count(*)"),
    ]
)


def gold_events_per_minute_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream the event count for each closed minute window into Gold."""
    return _run_gold_stream(spark, data_dir, [EVENTS])[EVENTS.name]


GOLD_EVENTS_PER_MINUTE_STREAM_SQL = _table_sql(_VOLUME, _CLOSED_MINUTES)


def gold_delay_buckets_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream event counts by delay bucket for each closed minute window into Gold."""
    return _run_gold_stream(spark, data_dir, [BUCKETS])[BUCKETS.name]


GOLD_DELAY_BUCKETS_STREAM_SQL = _table_sql(_BUCKETS, _CLOSED_MINUTES)


def gold_latency_percentiles_stream(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """Stream the exact p50, p90 and p99 delay for each closed minute window into Gold."""
    return _run_gold_stream(spark, data_dir, [PERCENTILES])[PERCENTILES.name]


GOLD_LATENCY_PERCENTILES_STREAM_SQL = _table_sql(_PERCENTILES, _CLOSED_MINUTES)


def gold_minute_metrics_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream the event count, mean and p95 delay, and latest event time for each closed minute window into Gold."""
    return _run_gold_stream(spark, data_dir, [METRICS])[METRICS.name]


# Expected streaming health metrics, excluding the run timestamp `computed_at`.
CLOSED_MINUTE_FIGURES_SQL = _table_sql(sql.HEALTH_METRICS, _CLOSED_MINUTES)


def gold_events_per_minute(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count events per minute in batch mode."""
    return EVENTS.from_events(SILVER_EVENTS.read(spark, data_dir))


GOLD_EVENTS_PER_MINUTE_SQL = _table_sql(_VOLUME, _ALL_MINUTES)


def gold_delay_buckets_per_minute(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count events per minute and delay bucket in batch mode."""
    return BUCKETS.from_events(SILVER_EVENTS.read(spark, data_dir))


GOLD_DELAY_BUCKETS_PER_MINUTE_SQL = _table_sql(_BUCKETS, _ALL_MINUTES)


def gold_latency_percentiles_per_minute(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """Compute the exact p50, p90 and p99 delay per minute in batch mode."""
    return PERCENTILES.from_events(SILVER_EVENTS.read(spark, data_dir))


GOLD_LATENCY_PERCENTILES_PER_MINUTE_SQL = _table_sql(_PERCENTILES, _ALL_MINUTES)


def gold_metrics_per_minute(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute health metrics per minute in batch mode."""
    return METRICS.from_events(SILVER_EVENTS.read(spark, data_dir)).drop("computed_at")


GOLD_METRICS_PER_MINUTE_SQL = _table_sql(sql.HEALTH_METRICS, _ALL_MINUTES)


def gold_hourly_metrics(
    spark: SparkSession, data_dir: DataDir, length: timedelta = HOUR
) -> DataFrame:
    """Compute exact values for all Gold metrics in one table, per window of `length` (one hour by default)."""
    return aggregate_all_metrics(SILVER_EVENTS.read(spark, data_dir), length)


_BUCKET_COLUMNS = ", ".join(
    f"count(*) FILTER (delay_bucket = '{name}') AS bucket_{name}"
    for name in ("lt_5s", "5_30s", "30_120s", "gte_120s")
)

GOLD_HOURLY_METRICS_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS events_count, {_BUCKET_COLUMNS},
       avg(processing_delay_sec) AS avg_delay_sec,
       {sql.percentile(50)} AS p50_delay_sec, {sql.percentile(90)} AS p90_delay_sec,
       {sql.percentile(95)} AS p95_delay_sec, {sql.percentile(99)} AS p99_delay_sec,
       max(event_ts) AS latest_event_ts_seen
FROM (SELECT *, date_trunc('hour', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start FROM silver_events)
GROUP BY window_start"""
