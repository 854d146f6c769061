"""Data quality reports: rejected rows, duplicates and reconciliation across layers."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import accounting, duplicates, quality
from tillstream.operators.gold import METRICS
from tillstream.operators.service_levels import get_latest_per_window
from tillstream.queries import sql_parts as sql
from tillstream.queries.inputs import (
    BRONZE_EVENTS,
    MINUTE_METRICS,
    RAW_LINES,
    SILVER_EVENTS,
    DataDir,
)

_RULES_SQL = {
    "event_id_null": "event_id IS NULL",
    "event_ts_null": "event_ts IS NULL",
    "store_id_null": "store_id IS NULL",
    "sku_null": "sku IS NULL",
    "qty_null": "qty IS NULL",
    "price_null": "price IS NULL",
    "qty_not_positive": "qty <= 0",
    "price_not_positive": "price <= 0",
    "price_nan": "isnan(price)",
    "channel_not_allowed": "coalesce(channel, '') NOT IN ('web', 'mobile', 'store')",
}
_REASONS_SQL = (
    "concat_ws(',', "
    + ", ".join(
        f"if({predicate}, '{rule}', NULL)" for rule, predicate in _RULES_SQL.items()
    )
    + ")"
)


def rule_violation_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the Bronze rows that violate each rule, and those rejected for that rule alone."""
    return quality.count_rule_violations(BRONZE_EVENTS.read(spark, data_dir))


RULE_VIOLATION_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, {sql.count_if(predicate)} AS failed_rows,
               {sql.count_if(f"{_REASONS_SQL} = '{rule}'")} AS sole_cause_rows, count(*) AS total_rows
        FROM bronze_events""" for rule, predicate in _RULES_SQL.items()
)


def quarantine_reasons(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each rejected Bronze row with the rules it violates, for follow-up with its producer."""
    return quality.rejects_with_reasons(BRONZE_EVENTS.read(spark, data_dir))


QUARANTINE_REASONS_SQL = (
    f"SELECT *, {_REASONS_SQL} AS reasons FROM bronze_events WHERE NOT {sql.IS_VALID}"
)


def store_reject_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each store's daily reject rate alongside the overall rate for that day."""
    return quality.reject_rates_by_store(BRONZE_EVENTS.read(spark, data_dir))


STORE_REJECT_RATES_SQL = f"""
SELECT *, bad_rows / row_count AS reject_rate, sum(bad_rows) OVER day / sum(row_count) OVER day AS day_reject_rate
FROM (SELECT {sql.utc_date("_ingest_ts")} AS ingest_date, store_id, count(*) AS row_count,
             {sql.count_if(f"NOT {sql.IS_VALID}")} AS bad_rows
      FROM bronze_events GROUP BY ALL)
WINDOW day AS (PARTITION BY ingest_date)"""


def store_clock_skew(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find stores whose clocks run ahead or were reset; their events distort delay metrics and watermarks."""
    return quality.detect_clock_skew(BRONZE_EVENTS.read(spark, data_dir))


STORE_CLOCK_SKEW_SQL = f"""
SELECT store_id, count(*) AS row_count, {sql.count_if("delay < 0")} AS ahead_rows,
       {sql.count_if("delay > 365 * 86400")} AS reset_rows, ahead_rows / row_count AS ahead_share,
       if(min(delay) < 0, -min(delay), NULL) AS max_ahead_sec
FROM (SELECT store_id, {sql.PROCESSING_DELAY_SQL} AS delay FROM bronze_events WHERE store_id IS NOT NULL AND event_ts IS NOT NULL)
GROUP BY store_id HAVING ahead_rows > 0 OR reset_rows > 0"""


def duplicate_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find duplicate event ids in Bronze and classify each as a redelivery or a conflict."""
    return duplicates.find_duplicate_ids(BRONZE_EVENTS.read(spark, data_dir))


DUPLICATE_REPORT_SQL = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT ({sql.CONTENT})) AS variants,
       count(DISTINCT _source_file) AS source_files, min(_ingest_ts) AS first_ingest_ts,
       max(_ingest_ts) AS last_ingest_ts, if(variants = 1, 'redelivery', 'conflict') AS kind
FROM bronze_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING copies > 1"""


def dedup_limit_tradeoff(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate how many duplicates could reach Silver at each state TTL, to help choose a deduplication strategy."""
    return duplicates.estimate_state_ttl_risk(BRONZE_EVENTS.read(spark, data_dir))


DEDUP_LIMIT_TRADEOFF_SQL = f"""
WITH repeated AS (
    SELECT count(*) - 1 AS repeats, min(event_ts) AS earliest, max(event_ts) AS latest
    FROM {sql.VALID_BRONZE} GROUP BY event_id HAVING repeats > 0)
SELECT limit_minutes, (SELECT count(*) FROM repeated) AS repeated_ids, count(repeats) AS ids_at_risk,
       coalesce(sum(repeats), 0)::BIGINT AS rows_at_risk
FROM (SELECT unnest([1, 2, 5, 10, 30, 60, 1440]) AS limit_minutes)
LEFT JOIN repeated ON earliest + to_minutes(limit_minutes) <= latest
GROUP BY limit_minutes"""


def duplicate_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster event ids that are retries of the same order, linked transitively by shared ids or content."""
    return duplicates.find_retry_clusters(BRONZE_EVENTS.read(spark, data_dir))


DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE deliveries AS (SELECT DISTINCT event_id, {sql.CONTENT} FROM {sql.VALID_BRONZE}),
links AS (
    SELECT a.event_id, b.event_id AS other FROM deliveries a JOIN deliveries b USING ({sql.CONTENT})
    WHERE a.event_id <> b.event_id),
reach AS (
    SELECT event_id, other FROM links
    UNION SELECT reach.event_id, links.other FROM reach JOIN links ON links.event_id = reach.other)
SELECT event_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY event_id"""


def layer_conservation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile Bronze row counts per ingest date as rejected, duplicate or retained."""
    return accounting.reconcile_row_counts(BRONZE_EVENTS.read(spark, data_dir))


LAYER_CONSERVATION_SQL = f"""
SELECT {sql.utc_date("_ingest_ts")} AS ingest_date, count(*) AS bronze_rows, {sql.count_if("valid")} AS valid_rows,
       {sql.count_if("NOT valid")} AS bad_rows, {sql.count_if("valid AND nth > 1")} AS duplicate_rows,
       {sql.count_if("valid AND nth = 1")} AS silver_rows
FROM (SELECT *, {sql.IS_VALID} AS valid, row_number() OVER (PARTITION BY event_id, valid ORDER BY _ingest_ts) AS nth
      FROM bronze_events)
GROUP BY ALL"""


def layer_row_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the row count and time range of each layer."""
    return accounting.summarize_layers(
        {
            "raw": (RAW_LINES.read(spark, data_dir), "arrived_at"),
            "bronze": (BRONZE_EVENTS.read(spark, data_dir), "event_ts"),
            "silver": (SILVER_EVENTS.read(spark, data_dir), "event_ts"),
            "gold": (MINUTE_METRICS.read(spark, data_dir), "window_start"),
        }
    )


LAYER_ROW_COUNTS_SQL = """
SELECT 'raw' AS layer, count(*) AS row_count, min(arrived_at) AS earliest_ts, max(arrived_at) AS latest_ts
FROM raw_lines
UNION ALL SELECT 'bronze', count(*), min(event_ts), max(event_ts) FROM bronze_events
UNION ALL SELECT 'silver', count(*), min(event_ts), max(event_ts) FROM silver_events
UNION ALL SELECT 'gold', count(*), min(window_start), max(window_start) FROM minute_metrics"""


def silver_partition_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the row count, units and time range per Silver date, to detect incomplete or missing partitions."""
    return accounting.summarize_silver_partitions(SILVER_EVENTS.read(spark, data_dir))


SILVER_PARTITION_COUNTS_SQL = """
SELECT event_date, count(*) AS row_count, sum(qty)::BIGINT AS units, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts
FROM silver_events GROUP BY event_date"""


def run_lineage_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize what each job run wrote to each Silver partition, to scope the backfill after a faulty run."""
    return accounting.summarize_run_lineage(SILVER_EVENTS.read(spark, data_dir))


RUN_LINEAGE_SUMMARY_SQL = """
SELECT _run_id, _job_version, event_date, count(*) AS row_count, count(DISTINCT _source_file) AS source_files,
       count(DISTINCT store_id) AS stores, min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS date_share
FROM silver_events GROUP BY _run_id, _job_version, event_date"""


def silver_replay_parity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare Silver with a rebuild from Bronze; count unchanged, changed, missing and extra events per date."""
    return accounting.check_silver_parity(
        SILVER_EVENTS.read(spark, data_dir), BRONZE_EVENTS.read(spark, data_dir)
    )


SILVER_REPLAY_PARITY_SQL = f"""
SELECT coalesce(stored_date, rebuilt_date) AS event_date, {sql.count_if("stored = rebuilt")} AS same,
       {sql.count_if("stored <> rebuilt")} AS changed, {sql.count_if("rebuilt_date IS NULL")} AS only_stored,
       {sql.count_if("stored_date IS NULL")} AS only_rebuilt, same = count(*) AS in_parity
FROM (SELECT event_id, ({sql.CONTENT}) AS stored, event_date AS stored_date FROM silver_events)
FULL JOIN (SELECT event_id, ({sql.CONTENT}) AS rebuilt, {sql.utc_date("event_ts")} AS rebuilt_date
           FROM {sql.FIRST_DELIVERIES}) USING (event_id)
GROUP BY 1"""


def metrics_rebuild_parity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare stored health metrics with a rebuild from Silver; count unchanged, changed, missing and extra windows."""
    stored_df = get_latest_per_window(MINUTE_METRICS.read(spark, data_dir))
    return accounting.check_gold_parity(
        stored_df, METRICS.from_events(SILVER_EVENTS.read(spark, data_dir)), METRICS
    )


_COMPARED_SQL = """(
    window_end, events_valid_count, avg_processing_delay_sec, p95_processing_delay_sec, latest_event_ts_seen)"""

METRICS_REBUILD_PARITY_SQL = f"""
WITH computed AS (
    SELECT window_start, window_end, {sql.HEALTH_METRICS} FROM {sql.with_minute_window("silver_events")} GROUP BY ALL)
SELECT coalesce(stored_date, rebuilt_date) AS window_date,
       {sql.count_if("stored IS NOT DISTINCT FROM rebuilt")} AS same,
       {sql.count_if("stored_date IS NOT NULL AND rebuilt_date IS NOT NULL")} - same AS changed,
       {sql.count_if("rebuilt_date IS NULL")} AS only_stored, {sql.count_if("stored_date IS NULL")} AS only_rebuilt,
       same = count(*) AS in_parity
FROM (SELECT window_start, {_COMPARED_SQL} AS stored, window_date AS stored_date FROM {sql.CURRENT_METRICS})
FULL JOIN (SELECT window_start, {_COMPARED_SQL} AS rebuilt, {sql.utc_date("window_start")} AS rebuilt_date
           FROM computed) USING (window_start)
GROUP BY 1"""
