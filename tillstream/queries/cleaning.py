"""Bronze-to-Silver queries: validation, enrichment and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.config import DedupStrategy
from tillstream.functions import rules
from tillstream.operators import silver
from tillstream.queries import sql_parts as sql
from tillstream.queries.inputs import BRONZE_EVENTS, DataDir, lake_from_bronze
from tillstream.streaming import silver as silver_job
from tillstream.streaming.flows import run_flows

_DERIVED = (
    "event_date",
    "ingest_date",
    "event_hour",
    "processing_delay_sec",
    "delay_bucket",
)
_ENRICHED = (*schemas.BRONZE.names, "_run_id", "_job_version", *_DERIVED)


def silver_clean_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run the Silver job and return one enriched row per valid event ID, taken from an arbitrary delivery."""
    lake = lake_from_bronze(spark, data_dir)
    run_flows(lake, silver_job.flows(lake))
    return lake.read_silver().select(*_ENRICHED, "dedup_comp_key")


# Candidate Silver rows before deduplication, excluding the run metadata columns.
SILVER_CANDIDATES_SQL = f"SELECT *, {sql.DERIVED_COLUMNS}, {sql.CONTENT_KEY} AS dedup_comp_key FROM {sql.VALID_BRONZE}"


def silver_quarantine_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream invalid Bronze rows, including duplicates, into the quarantine table and return it."""
    lake = lake_from_bronze(spark, data_dir)
    _, quarantine_flow = silver_job.flows(lake)
    run_flows(lake, [quarantine_flow])
    return lake.read_quarantine().select(*_ENRICHED)


# Expected quarantine rows, excluding the run metadata columns.
QUARANTINED_ROWS_SQL = (
    f"SELECT *, {sql.DERIVED_COLUMNS} FROM bronze_events WHERE NOT {sql.IS_VALID}"
)


def silver_clean_batch(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build Silver as a backfill or replay does, by enriching the first valid delivery of each event ID."""
    deduplicated_df = silver.first_deliveries(BRONZE_EVENTS.read(spark, data_dir))
    return silver.to_silver(deduplicated_df, silver.new_run_id()).select(
        *schemas.BRONZE.names, *_DERIVED, "dedup_comp_key"
    )


SILVER_CLEAN_BATCH_SQL = f"""
SELECT *, {sql.DERIVED_COLUMNS}, {sql.CONTENT_KEY} AS dedup_comp_key FROM {sql.FIRST_DELIVERIES}"""


def silver_enrich_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Derive the dates, hour, delay, delay bucket and validity flag for every Bronze row."""
    enriched_df = silver.enrich(BRONZE_EVENTS.read(spark, data_dir))
    return enriched_df.select(
        "event_id",
        "event_ts",
        "_ingest_ts",
        *_DERIVED,
        rules.is_valid().alias("is_valid"),
    )


SILVER_ENRICH_EVENTS_SQL = f"""
SELECT event_id, event_ts, _ingest_ts, {sql.DERIVED_COLUMNS}, {sql.IS_VALID} AS is_valid FROM bronze_events"""


def dedup_by_event_id(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate by event ID, deterministically keeping the first valid delivery."""
    return silver.first_deliveries(BRONZE_EVENTS.read(spark, data_dir))


DEDUP_BY_EVENT_ID_SQL = f"SELECT * FROM {sql.FIRST_DELIVERIES}"


def dedup_by_content(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Keep the first valid delivery per content key, which also removes retries sent with a new ID."""
    return silver.deduplicate_by_content(BRONZE_EVENTS.read(spark, data_dir))


DEDUP_BY_CONTENT_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY dedup_comp_key) AS copies
FROM (SELECT {sql.CONTENT_KEY} AS dedup_comp_key, * FROM {sql.VALID_BRONZE})
QUALIFY row_number() OVER (PARTITION BY dedup_comp_key ORDER BY _ingest_ts, event_id, _source_file) = 1"""


def dedup_bounded_state_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run the Silver job with watermark-bounded deduplication state, and count the rows written per event ID."""
    silver_df = _run_silver_dedup(spark, data_dir, DedupStrategy.RECENT_EVENT_ID)
    return silver_df.groupBy("event_id").agg(F.count("*").alias("copies_written"))


# The backlog runs as a single micro-batch, so no ID is evicted from state before its last duplicate arrives.
DEDUP_BOUNDED_STATE_STREAM_SQL = (
    f"SELECT DISTINCT event_id, 1::BIGINT AS copies_written FROM {sql.VALID_BRONZE}"
)


def dedup_by_content_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run the Silver job with content deduplication and return one row per distinct order, with any one of its IDs."""
    return _run_silver_dedup(spark, data_dir, DedupStrategy.CONTENT).select(
        schemas.EVENT.names
    )


def _run_silver_dedup(
    spark: SparkSession, data_dir: DataDir, method: DedupStrategy
) -> DataFrame:
    lake = lake_from_bronze(spark, data_dir).with_settings(silver_dedup=method)
    events_flow, _ = silver_job.flows(lake)
    run_flows(lake, [events_flow])
    return lake.read_silver()
