"""Queries on processing latency, late-arriving events and event volume over time."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import latency, lateness, stores, volume
from tillstream.queries import sql_parts as sql
from tillstream.queries.inputs import BRONZE_EVENTS, SILVER_EVENTS, DataDir

_MINUTES = sql.with_minute_window("silver_events")


def late_event_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find events to backfill: those that Silver's 10-minute watermark drops when processed in arrival order."""
    return lateness.find_dropped_events(BRONZE_EVENTS.read(spark, data_dir))


LATE_EVENT_AUDIT_SQL = f"""
SELECT event_id, event_ts, _ingest_ts, watermark, count(*) OVER id AS deliveries
FROM (SELECT *, {sql.HIGH_WATER_MARK} - INTERVAL 10 MINUTE AS watermark FROM {sql.VALID_BRONZE})
WINDOW id AS (PARTITION BY event_id)
QUALIFY bool_and(coalesce(event_ts <= watermark, false)) OVER id
    AND row_number() OVER (id ORDER BY _ingest_ts, event_ts) = 1"""


def gold_replay_parity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare per-minute live counts, which exclude rows behind the 2-minute watermark, with replay counts."""
    return lateness.live_and_replayed_counts(SILVER_EVENTS.read(spark, data_dir))


GOLD_REPLAY_PARITY_SQL = f"""
SELECT window_start, {sql.count_if("late IS NOT TRUE")} AS live_count, count(*) AS replay_count,
       CASE WHEN live_count = replay_count THEN 'same' WHEN live_count = 0 THEN 'only_replay'
            ELSE 'changed' END AS status
FROM (SELECT *, window_end <= {sql.HIGH_WATER_MARK} - INTERVAL 2 MINUTE AS late FROM {_MINUTES})
GROUP BY window_start"""


def lateness_limit_tradeoff(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the share of each channel's events that different watermark delays would drop."""
    return lateness.late_drop_rates(SILVER_EVENTS.read(spark, data_dir))


LATENESS_LIMIT_TRADEOFF_SQL = f"""
SELECT channel, limit_minutes, count(*) AS events_count,
       {sql.count_if("event_ts + to_minutes(limit_minutes) <= high_water")} AS late_events,
       late_events / events_count AS late_share
FROM (SELECT *, unnest([1, 2, 5, 10, 30, 60, 1440]) AS limit_minutes
      FROM (SELECT *, {sql.HIGH_WATER_MARK} AS high_water FROM silver_events))
GROUP BY channel, limit_minutes"""


def delay_bucket_share(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the share of events in each delay bucket per minute."""
    return latency.delay_bucket_shares(SILVER_EVENTS.read(spark, data_dir))


DELAY_BUCKET_SHARE_SQL = f"""
SELECT window_start, delay_bucket, count(*) AS events_count,
       (sum(count(*)) OVER (PARTITION BY window_start))::BIGINT AS window_events, events_count / window_events AS share
FROM {_MINUTES} GROUP BY window_start, delay_bucket"""


def latency_divergence(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare p95 and mean delay per minute to distinguish tail latency from a general slowdown."""
    return latency.p95_to_mean_ratio(SILVER_EVENTS.read(spark, data_dir))


LATENCY_DIVERGENCE_SQL = f"""
SELECT window_start, count(*) AS events_count, avg(processing_delay_sec) AS avg_delay_sec,
       {sql.percentile(95)} AS p95_delay_sec, p95_delay_sec - avg_delay_sec AS gap_sec,
       if(avg_delay_sec > 0, p95_delay_sec / avg_delay_sec, NULL) AS ratio
FROM {_MINUTES} GROUP BY window_start"""


def latency_incidents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Merge consecutive high-latency minutes into incidents, so that each slowdown raises a single alert."""
    return latency.find_incidents(SILVER_EVENTS.read(spark, data_dir))


LATENCY_INCIDENTS_SQL = f"""
WITH slow AS (
    SELECT *, window_start IS DISTINCT FROM lag(window_start) OVER (ORDER BY window_start) + INTERVAL 1 MINUTE AS opens
    FROM ({LATENCY_DIVERGENCE_SQL}) WHERE p95_delay_sec >= 300)
SELECT incident_start, max(window_start) + INTERVAL 1 MINUTE AS incident_end, count(*) AS slow_minutes,
       sum(events_count)::BIGINT AS events_count, max(p95_delay_sec) AS peak_p95_sec,
       if(peak_p95_sec >= 900, 'critical', 'warning') AS severity
FROM (SELECT *, max(window_start) FILTER (opens) OVER (ORDER BY window_start) AS incident_start FROM slow)
GROUP BY incident_start"""


def latency_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the slope of the hourly median delay per day and channel, to detect gradual slowdowns."""
    return latency.compute_delay_drift(SILVER_EVENTS.read(spark, data_dir))


LATENCY_DRIFT_SQL = f"""
SELECT event_date, channel, count(*) AS hours_seen,
       if(hours_seen > 1, regr_slope(middle, event_hour), NULL) AS slope_sec_per_hour,
       min(middle) AS min_median_sec, max(middle) AS max_median_sec
FROM (SELECT event_date, channel, event_hour, {sql.percentile(50)} AS middle FROM silver_events GROUP BY ALL)
GROUP BY event_date, channel"""


def delay_outliers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the events whose delay exceeds their day's p99, with their lineage."""
    return latency.find_outliers(SILVER_EVENTS.read(spark, data_dir))


DELAY_OUTLIERS_SQL = f"""
SELECT event_id, event_date, store_id, channel, _source_file, processing_delay_sec, day_p99_sec
FROM silver_events
JOIN (SELECT event_date, {sql.percentile(99)} AS day_p99_sec FROM silver_events GROUP BY event_date) USING (event_date)
WHERE processing_delay_sec > day_p99_sec"""


def missing_windows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """The stretches of minutes without any event, which the Gold tables leave out silently."""
    return volume.find_gaps(SILVER_EVENTS.read(spark, data_dir))


MISSING_WINDOWS_SQL = sql.minute_gaps_sql("silver_events", "event_ts")


def volume_spikes_and_drops(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find minutes whose volume is at least three times, or at most a third of, the prior 30-minute average."""
    return volume.detect_spikes_and_drops(SILVER_EVENTS.read(spark, data_dir))


VOLUME_SPIKES_AND_DROPS_SQL = f"""
WITH grid AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS window_start
    FROM {_MINUTES}),
counts AS (
    SELECT window_start, count(event_id) AS events_count
    FROM grid LEFT JOIN {_MINUTES} USING (window_start) GROUP BY ALL),
judged AS (
    SELECT *, sum(events_count) OVER half_hour AS earlier FROM counts
    WINDOW half_hour AS (ORDER BY window_start ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER half_hour = 30)
SELECT window_start, events_count, earlier / 30 AS baseline,
       CASE WHEN events_count >= 5 AND 10 * events_count >= earlier THEN 'spike'
            WHEN earlier >= 150 AND 90 * events_count <= earlier THEN 'drop' END AS kind
FROM judged WHERE kind IS NOT NULL"""


def freshness_timeline(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute Silver's freshness gap at each minute boundary, with the dashboard's freshness status."""
    return volume.freshness_by_minute(SILVER_EVENTS.read(spark, data_dir))


FRESHNESS_TIMELINE_SQL = f"""
WITH checks AS (
    SELECT unnest(generate_series({sql.minute("min(_ingest_ts)")}, max(_ingest_ts), INTERVAL 1 MINUTE)) AS check_ts
    FROM silver_events),
seen AS (
    SELECT DISTINCT _ingest_ts, max(event_ts) OVER (ORDER BY _ingest_ts) AS latest_event_ts_seen FROM silver_events)
SELECT check_ts, latest_event_ts_seen, {sql.seconds_elapsed("latest_event_ts_seen", "check_ts")} AS freshness_gap_sec,
       {sql.freshness_status("freshness_gap_sec")} AS status
FROM checks ASOF JOIN seen ON check_ts >= _ingest_ts"""


def ingest_backlog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the events produced but not yet ingested, per minute."""
    return volume.compute_backlog(SILVER_EVENTS.read(spark, data_dir))


INGEST_BACKLOG_SQL = f"""
WITH moves AS (SELECT {sql.minute("event_ts")} AS happened, {sql.minute("_ingest_ts")} AS arrived FROM silver_events)
SELECT window_start, (SELECT count(*) FROM moves WHERE happened = window_start) AS produced,
       (SELECT count(*) FROM moves WHERE arrived = window_start) AS ingested,
       (SELECT count(*) FROM moves WHERE happened <= window_start AND arrived > window_start) AS backlog
FROM (SELECT happened AS window_start FROM moves UNION SELECT arrived FROM moves)"""


def store_stoppages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find store outages (an hour or more without events), including ongoing ones."""
    return stores.find_outages(SILVER_EVENTS.read(spark, data_dir))


STORE_STOPPAGES_SQL = f"""
SELECT store_id, silent_from, resumed_at,
       {sql.seconds_elapsed("silent_from", "coalesce(resumed_at, table_end)")} AS silent_sec
FROM (SELECT store_id, event_ts AS silent_from, max(event_ts) OVER () AS table_end,
             lead(event_ts) OVER (PARTITION BY store_id ORDER BY event_ts) AS resumed_at
      FROM silver_events)
WHERE silent_sec >= 3600"""


def store_daily_sla(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each store's daily delivery latency and status, ranked worst first."""
    return stores.daily_service_levels(SILVER_EVENTS.read(spark, data_dir))


STORE_DAILY_SLA_SQL = f"""
SELECT *, {sql.latency_status("p95_delay_sec")} AS status,
       (rank() OVER (PARTITION BY event_date ORDER BY p95_delay_sec DESC))::INT AS worst_rank
FROM (SELECT event_date, store_id, count(*) AS events_count,
             avg((processing_delay_sec < 120)::INT) AS on_time_share, {sql.percentile(95)} AS p95_delay_sec
      FROM silver_events GROUP BY ALL)"""
