"""The Silver job: writes deduplicated valid events partitioned by event date, and quarantines rejected rows.

The `silver_dedup` setting selects the deduplication strategy:

    event_id         keeps every ID in state indefinitely; drops late rows
    recent_event_id  evicts IDs older than the watermark; drops late rows
    content          deduplicates on content instead of ID; drops late rows
    first_delivery   checks each batch against the Silver table. It is stateless, deterministic and drops no
                     late rows, but scans Silver's IDs on every batch, so it is best suited to scheduled runs.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.config import DedupStrategy
from tillstream.functions import rules
from tillstream.lake import Lake
from tillstream.operators import silver
from tillstream.operators.skew import by_size
from tillstream.sources import files, writers
from tillstream.sources.revisions import Revision
from tillstream.sources.tables import read_table
from tillstream.sources.workspace import cached, materialize
from tillstream.streaming import dedup, pairing
from tillstream.streaming.flows import (
    BatchSink,
    FileSink,
    Flow,
    partition_like_state_store,
)
from tillstream.streaming.layers import TableStream, bronze_stream
from tillstream.streaming.progress import REJECTS_METRIC
from tillstream.streaming.watermarks import TimedInput

_STATEFUL = {
    DedupStrategy.EVENT_ID: dedup.by_event_id,
    DedupStrategy.RECENT_EVENT_ID: dedup.by_recent_event_id,
    DedupStrategy.CONTENT: dedup.by_content,
}


def flows(
    lake: Lake, run_id: str | None = None, rebuilding: bool = False
) -> tuple[Flow, Flow]:
    """Build the Silver and quarantine flows, each with its own checkpoint. Raise if Bronze fails validation.

    When `rebuilding`, the ID-based strategies write the first delivery of each ID, as `first_delivery` does.
    """
    bronze = bronze_stream(lake)
    run_id = run_id or silver.new_run_id()
    strategy = resolve_dedup_method(lake, DedupStrategy.EVENT_ID)
    if strategy == DedupStrategy.FIRST_DELIVERY:
        silver_flow = _build_merge_flow(lake, bronze, run_id)
    else:
        silver_flow = _build_stateful_flow(lake, bronze, run_id, strategy, rebuilding)
    if not files.exists(lake.spark, silver_flow.checkpoint):
        files.write_text(lake.spark, _get_dedup_method_path(lake), strategy)
    return silver_flow, _build_quarantine_flow(lake, bronze, run_id)


def resolve_dedup_method(lake: Lake, default: DedupStrategy) -> DedupStrategy:
    """Return the configured strategy, else the one the current or previous Silver started with, else `default`."""
    marker = pairing.read_marker(lake.spark, lake.checkpoint("silver"))
    saved_strategy = (
        marker.kind
        if marker
        else files.read_text(lake.spark, _get_dedup_method_path(lake))
    )
    return DedupStrategy(lake.settings.silver_dedup or saved_strategy or default)


def append_new_events(lake: Lake, bronze: DataFrame, run_id: str) -> None:
    """Idempotently append the first delivery of each event that is not yet in Silver."""
    spark = bronze.sparkSession
    accepted_df = bronze.where(lake.accepts())
    writers.recover_interrupted_swaps(spark, lake.silver)
    if files.has_data(spark, lake.silver) or lake.revision.name:
        new_events_df = silver.new_events(
            accepted_df, read_table(spark, lake.silver, schemas.SILVER)
        )
    else:
        new_events_df = silver.first_deliveries(accepted_df)
    writers.append(
        silver.to_silver_by_date(new_events_df, run_id), lake.silver, "event_date"
    )


def _get_dedup_method_path(lake: Lake) -> str:
    """Return the strategy file's path. It is next to Bronze so replays find it if Silver and its checkpoint are lost."""
    return files.join(lake.settings.root, "_silver_dedup")


def _build_stateful_flow(
    lake: Lake,
    bronze: TableStream,
    run_id: str,
    strategy: DedupStrategy,
    rebuilding: bool,
) -> Flow:
    checkpoint = lake.checkpoint("silver")
    revision = lake.revision
    accepted_input = TimedInput(
        bronze.where(lake.accepts()),
        "event_ts",
        lake.settings.silver_lateness,
        checkpoint,
    )
    lookups = (
        (_read_repair_event_ids(lake, revision, checkpoint),) if revision.name else ()
    )

    def build_stream(max_files: int | None) -> DataFrame:
        deduped_df = _STATEFUL[strategy](accepted_input.stream(max_files))
        for repair_ids_df in lookups:
            deduped_df = deduped_df.join(
                by_size(repair_ids_df), "event_id", "left_anti"
            )
        if rebuilding and strategy != DedupStrategy.CONTENT:
            deduped_df = _replace_with_first_delivery(
                deduped_df, lake.read_bronze().where(lake.accepts())
            )
        return silver.to_silver(deduped_df, run_id)

    sink = FileSink(lake.silver, ("event_date",))
    return Flow(
        "silver",
        build_stream,
        sink,
        checkpoint,
        strategy,
        (accepted_input,),
        revision,
        feeds_streams=True,
        lookups=lookups,
    )


def _read_repair_event_ids(
    lake: Lake, revision: Revision, checkpoint: str
) -> DataFrame:
    """Read the event IDs that repairs added to Silver, which are therefore missing from the stream's state."""
    repair_ids_df = lake.spark.read.schema("event_id string").parquet(
        *revision.new_id_folders(lake.silver)
    )
    return partition_like_state_store(lake, checkpoint, repair_ids_df, "event_id")


def _replace_with_first_delivery(deduped_df: DataFrame, bronze: DataFrame) -> DataFrame:
    """Replace each row with its event's first delivery. IDs newer than the Bronze snapshot are left unchanged."""
    delivery = F.struct(*schemas.BRONZE.names)
    first_deliveries_df = materialize(
        silver.first_deliveries(bronze).select("event_id", delivery.alias("first"))
    )
    return (
        deduped_df.join(first_deliveries_df, "event_id", "left")
        .select(F.coalesce("first", delivery).alias("row"))
        .select("row.*")
    )


def _build_merge_flow(lake: Lake, bronze: TableStream, run_id: str) -> Flow:
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The first batch targets an empty table and is read once. Later batches are read repeatedly, so cache them.
        with cached(batch_df) if batch_id else nullcontext(batch_df) as df:
            append_new_events(lake, df, run_id)

    sink = BatchSink((lake.silver,), merge_batch)
    return Flow(
        "silver",
        bronze,
        sink,
        lake.checkpoint("silver"),
        DedupStrategy.FIRST_DELIVERY,
        feeds_streams=True,
    )


def _build_quarantine_flow(lake: Lake, bronze: TableStream, run_id: str) -> Flow:
    def build_stream(max_files: int | None) -> DataFrame:
        metrics = [
            F.count("*").alias("rejected_rows"),
            F.count_if(rules.is_valid()).alias("ahead_rows"),
        ]
        return silver.to_quarantine(
            bronze(max_files).where(~lake.accepts()).observe(REJECTS_METRIC, *metrics),
            run_id,
        )

    return Flow(
        "quarantine",
        build_stream,
        FileSink(lake.quarantine, ("ingest_date",)),
        lake.checkpoint("quarantine"),
    )
