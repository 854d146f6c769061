"""Queries that run each streaming monitor over its full input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.lake import Lake
from tillstream.operators.stores import classify_freshness
from tillstream.queries import sql_parts as sql
from tillstream.queries.inputs import (
    DataDir,
    lake_from_bronze,
    lake_from_feeds,
    lake_from_silver,
)
from tillstream.streaming import monitors
from tillstream.streaming.flows import Flow, run_flows


def _run_monitor(lake: Lake, build_flow: Callable[[Lake], Flow]) -> DataFrame:
    flow = build_flow(lake)
    run_flows(lake, [flow])
    return monitors.read_monitor_output(lake, flow)


def latency_alerts_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return a warning or critical alert for each closed one-minute window whose p95 delay breaches a threshold."""
    return _run_monitor(lake_from_silver(spark, data_dir), monitors.latency_alerts)


LATENCY_ALERTS_STREAM_SQL = f"""
SELECT window_start, window_end, {sql.latency_status(sql.percentile(95))} AS status, count(*) AS events_count,
       {sql.count_if("processing_delay_sec >= 300")} AS events_from_300s,
       {sql.count_if("processing_delay_sec >= 900")} AS events_from_900s
FROM {sql.closed_minutes_sql("silver_events")} GROUP BY window_start, window_end HAVING status <> 'healthy'"""


def reject_rate_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the reject rate per closed one-minute ingestion window, which the health metrics cannot show."""
    return _run_monitor(lake_from_bronze(spark, data_dir), monitors.reject_rates)


REJECT_RATE_STREAM_SQL = f"""
SELECT window_start, window_end, count(*) AS row_count, {sql.count_if(f"NOT {sql.IS_VALID}")} AS bad_rows,
       bad_rows / row_count AS reject_rate
FROM {sql.closed_minutes_sql("bronze_events", "_ingest_ts")} GROUP BY window_start, window_end"""


def rolling_health_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return volume and delay per channel over a 60-minute window that slides every five minutes."""
    return _run_monitor(lake_from_silver(spark, data_dir), monitors.rolling_health)


ROLLING_HEALTH_STREAM_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, channel, count(*) AS events_count,
       avg(processing_delay_sec) AS avg_delay_sec, max(processing_delay_sec) AS max_delay_sec,
       {sql.count_if("processing_delay_sec >= 120")} AS slow_events
FROM (SELECT *, {sql.minute("event_ts")} - to_minutes(minute(event_ts) % 5 + unnest(range(0, 60, 5))) AS window_start
      FROM silver_events)
WHERE window_start + INTERVAL 62 MINUTE <= (SELECT max(event_ts) FROM silver_events)
GROUP BY window_start, channel"""


def store_freshness_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert each store's latest event from the stream and classify its freshness as of the latest ingestion time."""
    return classify_freshness(
        _run_monitor(lake_from_silver(spark, data_dir), monitors.store_freshness)
    )


STORE_FRESHNESS_STREAM_SQL = f"""
SELECT * EXCLUDE (present), {sql.seconds_elapsed("latest_event_ts", "present")} AS freshness_gap_sec,
       {sql.freshness_status("freshness_gap_sec")} AS status
FROM (SELECT store_id, count(*) AS events_count, max(event_ts) AS latest_event_ts,
             last(event_id ORDER BY event_ts, event_id) AS latest_event_id, max(max(_ingest_ts)) OVER () AS present
      FROM silver_events GROUP BY store_id)"""


def store_activity_sessions_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return activity sessions per store, each emitted after more than 30 minutes of inactivity."""
    return _run_monitor(lake_from_silver(spark, data_dir), monitors.store_sessions)


STORE_ACTIVITY_SESSIONS_STREAM_SQL = """
WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER store + INTERVAL 30 MINUTE, true) AS opens
    FROM silver_events WINDOW store AS (PARTITION BY store_id ORDER BY event_ts))
SELECT store_id, session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS events_count,
       max(processing_delay_sec) AS max_delay_sec
FROM (SELECT *, max(event_ts) FILTER (opens) OVER (PARTITION BY store_id ORDER BY event_ts) AS session_start
      FROM marked)
GROUP BY store_id, session_start
HAVING session_end + INTERVAL 2 MINUTE <= (SELECT date_trunc('millisecond', max(event_ts)) FROM silver_events)"""


def feed_match_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Join the file and topic streams on payload bytes and return the topic's lead time for each match."""
    return _run_monitor(lake_from_feeds(spark, data_dir), monitors.feed_pairs)


FEED_MATCH_STREAM_SQL = """
SELECT source_file, line_no, topic, partition_no, msg_offset,
       epoch_ms(date_trunc('millisecond', arrived_at)) - epoch_ms(date_trunc('millisecond', broker_ts)) AS topic_lead_ms
FROM raw_lines JOIN (SELECT DISTINCT * FROM topic_records) ON msg_value = encode(line_text)
WHERE line_text <> '' AND abs(epoch_us(arrived_at) - epoch_us(broker_ts)) <= 600000000"""
