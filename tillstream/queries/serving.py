"""Dashboard datasets and reports on the stored health metrics table.

These queries read a static table, so its latest `computed_at` is used as the current time.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstream.config import load_settings
from tillstream.lake import Lake
from tillstream.operators import service_levels, serving, volume
from tillstream.plans.dashboard import Dashboard, last_write
from tillstream.plans.saved_sql import run_saved_sql
from tillstream.queries import sql_parts as sql
from tillstream.queries.inputs import MINUTE_METRICS, DataDir, create_scratch_lake

_NOW = "(SELECT max(computed_at) FROM minute_metrics)"
_FIGURES = "events_valid_count, avg_processing_delay_sec, p95_processing_delay_sec, latest_event_ts_seen, computed_at"
_STORED_GAP = sql.seconds_between("latest_event_ts_seen", "computed_at")


def _latest_rows_sql(rows: int, condition: str = "true") -> str:
    return f"(SELECT * FROM minute_metrics WHERE {condition} ORDER BY window_start DESC, computed_at DESC LIMIT {rows})"


def _create_dashboard(spark: SparkSession, data_dir: DataDir) -> Dashboard:
    """Create a dashboard on the metrics table in `data_dir`, unless TILLSTREAM_METRICS_PATH overrides the path."""
    defaults = create_scratch_lake(
        spark, metrics_path=MINUTE_METRICS.path(data_dir)
    ).settings
    return Dashboard(
        Lake.open(spark, load_settings(defaults=defaults)), clock=last_write
    )


def dashboard_refresh(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest window's headline metrics: volume, delays, freshness gap, freshness and latency status."""
    return _create_dashboard(spark, data_dir).headline()


DASHBOARD_REFRESH_SQL = f"""
SELECT window_start, window_end, latest_event_ts_seen, computed_at, coalesce(events_valid_count, 0) AS events_per_min,
       coalesce(avg_processing_delay_sec, 0) AS avg_delay_sec,
       coalesce(p95_processing_delay_sec, 0)::DOUBLE AS p95_delay_sec,
       {sql.seconds_elapsed("latest_event_ts_seen", "present")} AS freshness_gap_sec,
       {sql.freshness_status("freshness_gap_sec")} AS freshness_status,
       {sql.latency_status("p95_processing_delay_sec")} AS latency_status
FROM (SELECT *, {_NOW} AS present FROM {_latest_rows_sql(1)})"""


def dashboard_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the volume and latency chart series for the last 1, 3, 7 and 14 days."""
    return _create_dashboard(spark, data_dir).trend(serving.DASHBOARD_LOOKBACK_DAYS)


DASHBOARD_TREND_SQL = f"""
SELECT days, window_start, {_FIGURES} FROM (SELECT *, unnest([1, 3, 7, 14]) AS days FROM minute_metrics)
WHERE window_start >= {_NOW} - to_hours(24 * days) ORDER BY days, window_start"""


def dashboard_recent_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest 100 rows from the last day, for inspecting the chart data."""
    return _create_dashboard(spark, data_dir).recent_rows(days=1)


DASHBOARD_RECENT_ROWS_SQL = f"""
SELECT window_start, window_end, {_FIGURES} FROM {_latest_rows_sql(100, f"window_start >= {_NOW} - INTERVAL 24 HOUR")}"""


def saved_sql_health_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run the saved `health_report` query: the latest 60 rows, each with its freshness gap as of `computed_at`."""
    return run_saved_sql(
        create_scratch_lake(spark, metrics_path=MINUTE_METRICS.path(data_dir)),
        "health_report",
    )


SAVED_SQL_HEALTH_REPORT_SQL = f"""
SELECT * EXCLUDE (window_date) REPLACE ({sql.rounded("avg_processing_delay_sec")} AS avg_processing_delay_sec),
       {_STORED_GAP} AS freshness_gap_sec
FROM {_latest_rows_sql(60)}"""


def delay_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the mean and p95 delay of every stored row, oldest first."""
    return serving.delay_series(MINUTE_METRICS.read(spark, data_dir))


DELAY_TREND_SQL = f"""
SELECT window_start, {sql.rounded("avg_processing_delay_sec")} AS avg_processing_delay_sec, p95_processing_delay_sec
FROM minute_metrics ORDER BY window_start"""


def events_volume_newest_windows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return event counts for the latest 60 rows, which span more than an hour if windows are missing."""
    return serving.get_latest_volumes(MINUTE_METRICS.read(spark, data_dir))


EVENTS_VOLUME_NEWEST_WINDOWS_SQL = (
    f"SELECT window_start, events_valid_count FROM {_latest_rows_sql(60)}"
)


def newest_metric_rows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return all columns of the latest 10 rows, to confirm that Gold is readable and up to date."""
    return serving.get_latest_rows(MINUTE_METRICS.read(spark, data_dir), 10)


NEWEST_METRIC_ROWS_SQL = f"SELECT * FROM {_latest_rows_sql(10)}"


def delay_in_minutes_and_hours(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the delays of the latest 60 rows in minutes and hours, for readability during a long backlog."""
    return serving.get_latest_delays_in_minutes_and_hours(
        MINUTE_METRICS.read(spark, data_dir)
    )


DELAY_IN_MINUTES_AND_HOURS_SQL = f"""
SELECT window_start,
       {sql.rounded("avg_processing_delay_sec / 60")} AS avg_processing_delay_min,
       {sql.rounded("p95_processing_delay_sec / 60")} AS p95_processing_delay_min,
       {sql.rounded("avg_processing_delay_sec / 3600")} AS avg_processing_delay_hr,
       {sql.rounded("p95_processing_delay_sec / 3600")} AS p95_processing_delay_hr
FROM {_latest_rows_sql(60)}"""


def metrics_validation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate the health metrics table against its eight data quality rules."""
    return service_levels.validate(MINUTE_METRICS.read(spark, data_dir))


METRICS_VALIDATION_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, {sql.count_if(failure_condition)} AS failed_rows, count(*) AS total_rows,
               failed_rows = 0 OR ('{rule}' = 'p95_below_avg' AND failed_rows < total_rows / 2) AS passed
        FROM (SELECT *, count(*) OVER (PARTITION BY window_start) AS copies FROM minute_metrics)"""
    for rule, failure_condition in {
        "repeated_window": "copies > 1",
        "unaligned_start": f"window_start <> {sql.minute('window_start')}",
        "wrong_length": "window_end <> window_start + INTERVAL 1 MINUTE",
        "missing_value": """events_valid_count IS NULL OR avg_processing_delay_sec IS NULL
                            OR p95_processing_delay_sec IS NULL OR latest_event_ts_seen IS NULL""",
        "negative_count": "events_valid_count < 0",
        "p95_below_avg": "p95_processing_delay_sec < avg_processing_delay_sec AND NOT isnan(avg_processing_delay_sec)",
        "latest_outside_window": "latest_event_ts_seen < window_start OR latest_event_ts_seen >= window_end",
        "computed_too_early": "computed_at < latest_event_ts_seen",
    }.items()
)


def metrics_daily_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up the stored per-minute metrics into a daily service-level report."""
    return service_levels.daily_rollup(MINUTE_METRICS.read(spark, data_dir))


METRICS_DAILY_ROLLUP_SQL = f"""
SELECT window_date, count(*) AS windows, sum(greatest(events, 0))::BIGINT AS events_count,
       sum(events * mean) FILTER (weighs) / sum(events) FILTER (weighs) AS avg_delay_sec, max(p95) AS worst_p95_sec,
       {sql.count_if("p95 < 300")} AS healthy_windows, {sql.count_if("p95 BETWEEN 300 AND 899")} AS warning_windows,
       {sql.count_if("p95 >= 900")} AS critical_windows, {sql.count_if("p95 IS NULL")} AS unknown_windows
FROM (SELECT window_date, events_valid_count AS events, avg_processing_delay_sec AS mean,
             p95_processing_delay_sec AS p95, events > 0 AND isfinite(mean) AS weighs
      FROM {sql.CURRENT_METRICS})
GROUP BY window_date"""


def window_statuses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the freshness and latency status of every stored window, including healthy and unknown ones."""
    return service_levels.signal_statuses(MINUTE_METRICS.read(spark, data_dir))


WINDOW_STATUSES_SQL = f"""
SELECT window_start, 'freshness' AS signal, {_STORED_GAP} AS value_sec, {sql.freshness_status("value_sec")} AS status
FROM {sql.CURRENT_METRICS}
UNION ALL
SELECT window_start, 'latency', p95_processing_delay_sec, {sql.latency_status("p95_processing_delay_sec")}
FROM {sql.CURRENT_METRICS}"""


def status_alerts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the stored windows whose freshness or latency status is warning or critical."""
    return service_levels.find_alerts(MINUTE_METRICS.read(spark, data_dir))


STATUS_ALERTS_SQL = (
    f"SELECT * FROM ({WINDOW_STATUSES_SQL}) WHERE status IN ('warning', 'critical')"
)


def metrics_missing_windows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """The stretches of minutes that the health table lacks, and over which its charts draw a straight line."""
    return volume.find_gaps(MINUTE_METRICS.read(spark, data_dir), "window_start")


METRICS_MISSING_WINDOWS_SQL = sql.minute_gaps_sql("minute_metrics", "window_start")
