"""End-to-end runs, replays, restarts and repairs. Repairs work on a partitioned copy of the stored table."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.lake import Lake
from tillstream.operators import accounting, silver
from tillstream.operators.gold import EVENTS, METRICS
from tillstream.operators.service_levels import get_latest_per_window
from tillstream.plans import rehearsal, repair
from tillstream.plans.compaction import TARGET_FILE_BYTES, compact
from tillstream.plans.end_to_end import run_all_layers
from tillstream.plans.replay import cold_replay
from tillstream.queries import sql_parts as sql
from tillstream.queries.ingestion import BRONZE_INGEST_SQL
from tillstream.queries.inputs import (
    BRONZE_EVENTS,
    MINUTE_METRICS,
    SILVER_EVENTS,
    DataDir,
    lake_from_bronze,
    lake_from_lines,
    create_scratch_lake,
)
from tillstream.session import run_concurrently
from tillstream.sources import writers
from tillstream.sources.tables import read_date_range
from tillstream.sources.workspace import materialize, allocate_scratch_dir
from tillstream.streaming.progress import read_progress

# Default restart times, backfill date range and read date range.
SILVER_RESTART_AT = datetime(2025, 9, 10, 14, tzinfo=UTC)
GOLD_RESTART_AT = datetime(2025, 9, 4, 14, tzinfo=UTC)
BACKFILL_FIRST = date(2025, 9, 8)
BACKFILL_LAST = date(2025, 9, 10)
READ_FIRST = date(2025, 9, 3)
READ_LAST = date(2025, 9, 5)

_REPAIRED = (*schemas.EVENT.names, "_ingest_ts", "processing_delay_sec", "event_date")
_REBUILT_SQL = f"(SELECT *, {sql.DERIVED_COLUMNS} FROM {sql.FIRST_DELIVERIES})"


def _with_silver_copy(lake: Lake, data_dir: DataDir) -> Lake:
    writers.create(SILVER_EVENTS.read(lake.spark, data_dir), lake.silver, "event_date")
    return lake


def raw_to_gold_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Process the raw lines through Bronze, Silver and Gold, and return the health metrics for closed windows."""
    lake = lake_from_lines(spark, data_dir)
    run_all_layers(lake)
    return lake.read_gold(METRICS).drop(
        "p95_processing_delay_sec", "computed_at", "window_date"
    )


RAW_TO_GOLD_RUN_SQL = f"""
WITH bronze_events AS ({BRONZE_INGEST_SQL})
SELECT * EXCLUDE (p95_processing_delay_sec)
FROM (SELECT window_start, window_end, {sql.HEALTH_METRICS} FROM {sql.closed_minutes_sql(_REBUILT_SQL)} GROUP BY ALL)"""


def cold_replay_from_bronze(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rebuild Silver and Gold from Bronze, then reopen the lake and return the health metrics visible to readers."""
    lake = lake_from_bronze(spark, data_dir)
    cold_replay(lake)
    return (
        Lake.open(spark, lake.settings)
        .read_gold(METRICS)
        .drop("computed_at", "window_date")
    )


COLD_REPLAY_FROM_BRONZE_SQL = f"""
SELECT window_start, window_end, {sql.HEALTH_METRICS} FROM {sql.closed_minutes_sql(_REBUILT_SQL)} GROUP BY ALL"""


def silver_restart_recovery(
    spark: SparkSession, data_dir: DataDir, restart_at: datetime = SILVER_RESTART_AT
) -> DataFrame:
    """Restart the Silver job midway, and report which of the two runs wrote each event id."""
    lake = create_scratch_lake(spark)
    runs = rehearsal.rehearse_silver(
        lake, BRONZE_EVENTS.read(spark, data_dir), restart_at
    )
    run_no = F.array_position(
        F.lit([run.run_id for run in runs]), F.col("_run_id")
    ).cast("int")
    return lake.read_silver().select("event_id", run_no.alias("run_no"))


SILVER_RESTART_RECOVERY_SQL = f"""
WITH runs AS (SELECT *, if(_ingest_ts < TIMESTAMPTZ '{SILVER_RESTART_AT}', 1, 2) AS run FROM {sql.VALID_BRONZE}),
first_run AS (SELECT date_trunc('millisecond', max(event_ts)) - INTERVAL 10 MINUTE AS watermark FROM runs WHERE run = 1)
SELECT event_id, min(run) AS run_no FROM runs
WHERE run = 1 OR coalesce(event_ts > (SELECT watermark FROM first_run), true) GROUP BY event_id"""


def gold_restart_recovery(
    spark: SparkSession, data_dir: DataDir, restart_at: datetime = GOLD_RESTART_AT
) -> DataFrame:
    """Restart the per-minute count stream midway, and report which of the two runs closed each window."""
    lake = create_scratch_lake(spark)
    first_run, _ = rehearsal.rehearse_gold(
        lake, SILVER_EVENTS.read(spark, data_dir), restart_at, [EVENTS]
    )
    closed_by_first_run = F.col("window_end") <= F.lit(first_run.final_watermark).cast(
        "timestamp"
    )
    return (
        lake.read_gold(EVENTS)
        .drop("window_date")
        .withColumn("run_no", F.when(closed_by_first_run, 1).otherwise(2))
    )


GOLD_RESTART_RECOVERY_SQL = f"""
WITH first_run AS (
    SELECT max(event_ts) - INTERVAL 2 MINUTE AS watermark FROM silver_events
    WHERE _ingest_ts < TIMESTAMPTZ '{GOLD_RESTART_AT}')
SELECT window_start, window_end, count(*) AS events_count, run_no
FROM (SELECT *, if(window_end <= (SELECT watermark FROM first_run), 1, 2) AS run_no
      FROM {sql.closed_minutes_sql("silver_events")})
WHERE run_no = 2 OR _ingest_ts < TIMESTAMPTZ '{GOLD_RESTART_AT}' GROUP BY ALL"""


def stream_progress_report(
    spark: SparkSession,
    data_dir: DataDir,
    silver_restart_at: datetime = SILVER_RESTART_AT,
    gold_restart_at: datetime = GOLD_RESTART_AT,
) -> DataFrame:
    """Report rows, throughput, watermark, state and dropped late rows per Silver and Gold batch across a restart."""
    silver_lake = create_scratch_lake(spark)
    gold_lake = create_scratch_lake(spark)
    simulations = [
        partial(
            rehearsal.rehearse_silver,
            silver_lake,
            BRONZE_EVENTS.read(spark, data_dir),
            silver_restart_at,
        ),
        partial(
            rehearsal.rehearse_gold,
            gold_lake,
            SILVER_EVENTS.read(spark, data_dir),
            gold_restart_at,
        ),
    ]
    run_concurrently(spark, simulations)
    progress_df = read_progress(spark, silver_lake.progress).union(
        read_progress(spark, gold_lake.progress)
    )
    return progress_df.orderBy("stream", "batch_id")


def silver_backfill_dates(
    spark: SparkSession,
    data_dir: DataDir,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Backfill a range of Silver date partitions from Bronze, and return the full table."""
    lake = _with_silver_copy(lake_from_bronze(spark, data_dir), data_dir)
    repair.backfill_silver(lake, first, last)
    return lake.read_silver().select(*_REPAIRED)


SILVER_BACKFILL_DATES_SQL = f"""
WITH elsewhere AS (SELECT * FROM silver_events WHERE event_date NOT BETWEEN '{BACKFILL_FIRST}' AND '{BACKFILL_LAST}')
SELECT {", ".join(_REPAIRED)} FROM elsewhere
UNION ALL
SELECT {", ".join(_REPAIRED)} FROM {_REBUILT_SQL} ANTI JOIN elsewhere USING (event_id)
WHERE event_date BETWEEN '{BACKFILL_FIRST}' AND '{BACKFILL_LAST}'"""


def silver_incremental_merge(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Merge Bronze into Silver, and return the full table with each row's origin: stored or inserted."""
    lake = _with_silver_copy(lake_from_bronze(spark, data_dir), data_dir)
    run_id = repair.merge_into_silver(lake, lake.read_bronze())
    origin = F.when(F.col("_run_id") == run_id, "inserted").otherwise("stored")
    return lake.read_silver().select(*_REPAIRED, origin.alias("origin"))


SILVER_INCREMENTAL_MERGE_SQL = f"""
SELECT {", ".join(_REPAIRED)}, 'stored' AS origin FROM silver_events
UNION ALL
SELECT {", ".join(_REPAIRED)}, 'inserted' FROM {_REBUILT_SQL} ANTI JOIN silver_events USING (event_id)"""


def gold_metrics_upsert(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert health metrics recomputed from Silver, and return the table with the action applied to each window."""
    lake = create_scratch_lake(spark)
    stored_df = MINUTE_METRICS.read(spark, data_dir)
    writers.create(
        writers.rebalance_by_partition(get_latest_per_window(stored_df), "window_date"),
        lake.gold(METRICS),
        "window_date",
    )
    repair.upsert_gold(lake, SILVER_EVENTS.read(spark, data_dir), [METRICS])
    before_df = stored_df.groupBy("window_start").agg(
        F.max("computed_at").alias("formerly_computed_at")
    )
    prev_ts = F.col("formerly_computed_at")
    action = (
        F.when(prev_ts.isNull(), "inserted")
        .when(prev_ts == F.col("computed_at"), "kept")
        .otherwise("updated")
    )
    after_df = lake.read_gold(METRICS).join(before_df, "window_start", "left")
    return after_df.withColumn("action", action).drop(
        "computed_at", "formerly_computed_at"
    )


GOLD_METRICS_UPSERT_SQL = f"""
WITH computed AS (
    SELECT window_start, window_end, {sql.HEALTH_METRICS}, {sql.utc_date("window_start")} AS window_date
    FROM {sql.with_minute_window("silver_events")} GROUP BY ALL)
SELECT *, if(window_start IN (SELECT window_start FROM minute_metrics), 'updated', 'inserted') AS action FROM computed
UNION ALL
SELECT * EXCLUDE (computed_at), 'kept' FROM {sql.CURRENT_METRICS} ANTI JOIN computed USING (window_start)"""


def quarantine_readmit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Recover events rejected only because of casing or surrounding spaces in their channel."""
    bronze_df = BRONZE_EVENTS.read(spark, data_dir)
    quarantine_df = materialize(silver.rejected_rows(bronze_df))
    return repair.readmit(
        quarantine_df,
        silver.valid_rows(bronze_df),
        allocate_scratch_dir(spark, "readmit"),
    )


QUARANTINE_READMIT_SQL = f"""
WITH repaired AS (
    SELECT * REPLACE (lower(regexp_extract(channel, '^ *([A-Za-z]+) *$', 1)) AS channel),
           channel AS original_channel
    FROM bronze_events ANTI JOIN {sql.VALID_BRONZE} USING (event_id))
SELECT * FROM repaired WHERE {sql.IS_VALID}
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY _ingest_ts, event_ts, store_id, sku, qty, price, original_channel, _source_file) = 1"""


def silver_compaction(
    spark: SparkSession, data_dir: DataDir, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact Silver to the target file size, and count the rows and files written to each date partition."""
    source = SILVER_EVENTS.path(data_dir)
    target = allocate_scratch_dir(spark, "compacted")
    compacted_df = compact(spark, source, target, "event_date", target_file_bytes)
    return accounting.summarize_silver_partitions(
        compacted_df, F.count_distinct("_metadata.file_name").alias("file_count")
    )


def silver_date_range_read(
    spark: SparkSession,
    data_dir: DataDir,
    first: date = READ_FIRST,
    last: date = READ_LAST,
) -> DataFrame:
    """Read the events in a date range, scanning only the matching partition directories."""
    lake = _with_silver_copy(create_scratch_lake(spark), data_dir)
    return read_date_range(spark, lake.silver, schemas.SILVER, first, last).select(
        *schemas.EVENT.names, "event_date"
    )


SILVER_DATE_RANGE_READ_SQL = f"""
SELECT event_id, {sql.CONTENT}, event_date FROM silver_events
WHERE event_date BETWEEN '{READ_FIRST}' AND '{READ_LAST}'"""
