"""Bronze-to-Silver transformations: validation, enrichment and deduplication.

Validation and enrichment also work on streams; see `tillstream.streaming.dedup` for streaming deduplication.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions import rules
from tillstream.functions.instants import (
    in_date_range,
    seconds_between,
    utc_date,
    utc_hour,
)
from tillstream.functions.keys import content_key
from tillstream.functions.status import delay_bucket
from tillstream.operators.bronze import feed
from tillstream.operators.skew import (
    first_per_key,
    key_filter,
    share_most_keys,
    except_all,
    anti_join_large,
)
from tillstream.sources.workspace import materialize
from tillstream.sources.writers import rebalance_by_partition

JOB_VERSION = "v1.0"

# A total order over an ID's deliveries, so that deduplication is deterministic regardless of partitioning.
DELIVERY_ORDER = ("_ingest_ts", *schemas.CONTENT_COLUMNS, "_source_file")

# Maximum number of date partitions a task may write (one file each) before rebalancing is worth a shuffle.
DATES_PER_TASK = 16


def new_run_id() -> str:
    return str(uuid.uuid4())


def valid_rows(bronze: DataFrame) -> DataFrame:
    return bronze.where(rules.is_valid())


def rejected_rows(bronze: DataFrame) -> DataFrame:
    return bronze.where(rules.is_rejected())


def enrich(bronze: DataFrame) -> DataFrame:
    """Add the event date, ingest date, event hour, delay and delay bucket columns.

    The delay is measured to Bronze's `_ingest_ts` rather than the current time, so replays give the same results.
    """
    delay = seconds_between("event_ts", "_ingest_ts")
    return bronze.withColumns(
        {
            "event_date": utc_date("event_ts"),
            "ingest_date": utc_date("_ingest_ts"),
            "event_hour": utc_hour("event_ts"),
            "processing_delay_sec": delay,
            "delay_bucket": delay_bucket(delay),
        }
    )


def to_silver(kept: DataFrame, run_id: str) -> DataFrame:
    """Convert valid, deduplicated Bronze rows to the Silver schema."""
    return (
        _with_run_metadata(enrich(kept), run_id)
        .withColumn("dedup_comp_key", content_key())
        .select(schemas.SILVER.names)
    )


def to_silver_by_date(kept: DataFrame, run_id: str) -> DataFrame:
    """Rebalance by event date to write fewer files, then apply `to_silver`.

    Rebalancing first keeps the large derived columns out of the shuffle.
    """
    return to_silver(
        rebalance_by_partition(
            kept.withColumn("event_date", utc_date("event_ts")), "event_date"
        ),
        run_id,
    )


def to_silver_increment(kept: DataFrame, run_id: str, date_count: int) -> DataFrame:
    """Apply `to_silver` for an incremental write to a live table.

    If the rows span few dates, they keep their partitioning from deduplication, as in that table's own job.
    """
    return (
        to_silver(kept, run_id)
        if date_count <= DATES_PER_TASK
        else to_silver_by_date(kept, run_id)
    )


def to_quarantine(rejects: DataFrame, run_id: str) -> DataFrame:
    """Convert rejected Bronze rows to the quarantine schema."""
    return _with_run_metadata(enrich(rejects), run_id).select(schemas.QUARANTINE.names)


def first_deliveries(bronze: DataFrame) -> DataFrame:
    """Return the first valid delivery of each event ID, ignoring any earlier invalid ones."""
    return _deduplicate_by_id(valid_rows(bronze))


def new_events(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the first valid delivery of each event ID not yet in Silver, regardless of lateness.

    If the two tables mostly overlap, only IDs are compared first, to avoid shuffling full rows for existing
    events. Otherwise, Silver is pre-filtered to the IDs that may appear in Bronze.
    """
    valid = valid_rows(bronze)
    silver_ids = silver.select("event_id")
    if share_most_keys(valid, silver_ids, "event_id"):
        new_ids = materialize(_find_new_ids(valid, silver_ids))
        deduplicated = _deduplicate_by_id(
            valid.transform(key_filter(new_ids, "event_id"))
        )
        return deduplicated.join(new_ids, "event_id", "left_semi")
    return _deduplicate_by_id(valid).join(
        silver_ids.transform(key_filter(bronze, "event_id")), "event_id", "left_anti"
    )


def new_events_in_date_range(
    bronze: DataFrame, silver: DataFrame, first: date, last: date
) -> DataFrame:
    """Return the `new_events` with an event date between `first` and `last`, inclusive.

    An out-of-range delivery matters only if it arrived first. Its ingest and event timestamps determine that,
    so its other non-key columns are set to null before the shuffle.
    """
    in_range = in_date_range("event_ts", first, last)
    filter_by_ids = key_filter(bronze.where(in_range), "event_id")
    detail_cols = [
        name for name in DELIVERY_ORDER if name not in ("_ingest_ts", "event_ts")
    ]
    valid = filter_by_ids(valid_rows(bronze)).withColumns(
        {name: F.when(in_range, F.col(name)) for name in detail_cols}
    )
    deduplicated = _deduplicate_by_id(valid).where(in_range)
    return deduplicated.join(
        filter_by_ids(silver.select("event_id")), "event_id", "left_anti"
    )


def deduplicate_by_content(bronze: DataFrame) -> DataFrame:
    """Keep the first valid delivery per content key, regardless of event ID, adding the key and a `copies` count."""
    first = F.min(F.struct("_ingest_ts", "event_id", "_source_file"))
    return (
        valid_rows(bronze)
        .groupBy(*schemas.CONTENT_COLUMNS)
        .agg(first.alias("first"), F.count("*").alias("copies"))
        .select("*", "first.*")
        .select(content_key().alias("dedup_comp_key"), *schemas.BRONZE.names, "copies")
    )


def find_recoverable_rejects(rejects: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return rejects that are valid after channel normalization, keeping the first per ID not in `accepted`."""
    order_cols = [
        "original_channel" if name == "channel" else name for name in DELIVERY_ORDER
    ]
    candidates = first_per_key(
        valid_rows(_normalize_channel(rejected_rows(rejects))), ["event_id"], order_cols
    )
    return anti_join_large(candidates, accepted, "event_id")


def get_remaining_rejects(rejects: DataFrame, recovered: DataFrame) -> DataFrame:
    """Return `rejects` minus the `recovered` rows. Their duplicates are kept, so that row counts reconcile."""
    normalized = _normalize_channel(rejects)
    skipped = except_all(
        _restore_original_channel(valid_rows(normalized)),
        _restore_original_channel(recovered),
    )
    return _restore_original_channel(rejected_rows(normalized)).union(skipped)


def _deduplicate_by_id(deliveries: DataFrame) -> DataFrame:
    """Keep the first delivery per event ID. On a tie between feeds, prefer the file feed, regardless of file name."""
    *order_cols, source_col = DELIVERY_ORDER
    return first_per_key(deliveries, ["event_id"], [*order_cols, feed(), source_col])


def _find_new_ids(deliveries: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct event IDs in `deliveries` that are not in `existing`.

    Avoids an anti join, which Spark would push below the aggregation, sending all duplicates of an ID to one task.
    """
    ids = deliveries.select("event_id", F.lit(False).alias("stored")).union(
        existing.select("event_id", F.lit(True))
    )
    return (
        ids.groupBy("event_id")
        .agg(F.max("stored").alias("stored"))
        .where(~F.col("stored"))
        .select("event_id")
    )


def _normalize_channel(rejects: DataFrame) -> DataFrame:
    channel = F.col("channel")
    return rejects.select(schemas.BRONZE.names).withColumns(
        {"channel": rules.normalize_channel(channel), "original_channel": channel}
    )


def _restore_original_channel(normalized: DataFrame) -> DataFrame:
    return normalized.withColumn("channel", F.col("original_channel")).select(
        schemas.BRONZE.names
    )


def _with_run_metadata(rows: DataFrame, run_id: str) -> DataFrame:
    return rows.withColumns(
        {"_run_id": F.lit(run_id), "_job_version": F.lit(JOB_VERSION)}
    )
