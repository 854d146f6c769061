"""Cold replay: a full rebuild of all tables derived from Bronze."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.config import DedupStrategy
from tillstream.errors import ConfigurationError, VerificationError
from tillstream.lake import Lake
from tillstream.operators import silver
from tillstream.operators.accounting import check_gold_parity
from tillstream.operators.gold import GOLD_TABLES
from tillstream.plans.end_to_end import run_derived_layers
from tillstream.plans.repair import with_additions
from tillstream.session import run_concurrently
from tillstream.sources import files, revisions, versions
from tillstream.sources.tables import require_path
from tillstream.streaming.silver import resolve_dedup_method

logger = logging.getLogger(__name__)

_DERIVED_PATH_SETTINGS = (
    "silver_path",
    "quarantine_path",
    "gold_path",
    "metrics_path",
    "checkpoint_path",
)


@dataclass(frozen=True)
class BronzeCounts:
    """Point-in-time Bronze row counts, computed independently of the rebuild."""

    rows: int
    duplicates: int
    last_ingest_micros: int | None


def cold_replay(lake: Lake) -> Lake:
    """Rebuild Silver, the quarantine and Gold in a new directory, and publish the build once it is verified.

    Runs the regular jobs with new checkpoints alongside the new outputs, so they can later resume from the end of
    the replay with the same deduplication strategy. Readmitted events are preserved, and every other ID keeps its
    first delivery. Bronze ingestion may continue during the replay. Bronze and the previous build are not modified.
    """
    if path_overrides := [
        name for name in _DERIVED_PATH_SETTINGS if getattr(lake.settings, name)
    ]:
        raise ConfigurationError(
            f"a replay chooses new folders itself; unset {', '.join(path_overrides)}"
        )
    lake.require_bronze()
    dedup_strategy = resolve_dedup_method(lake, DedupStrategy.FIRST_DELIVERY)
    dedup_key = (
        schemas.CONTENT_COLUMNS
        if dedup_strategy == DedupStrategy.CONTENT
        else ["event_id"]
    )
    build_dir = files.OwnFolder(
        lake.spark, lake.rebuilds, f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
    )
    rebuilt_lake = replace(lake, build=build_dir.path)
    readmitted_df = lake.read_readmissions()
    if files.exists(lake.spark, lake.readmissions):
        seeded_lake = with_additions(
            rebuilt_lake, silver.to_silver_by_date(readmitted_df, silver.new_run_id())
        )
        revisions.publish(lake.spark, rebuilt_lake.silver, seeded_lake.draft)
    # List the Bronze files before the rebuild starts, so the counts cover only files that the rebuild also reads.
    # A readmitted event counts twice on both sides of the reconciliation: once as a reject and once as a valid event.
    count_bronze = partial(
        take_census, lake.read_bronze().union(readmitted_df), lake.accepts(), dedup_key
    )
    rebuild = partial(
        run_derived_layers,
        rebuilt_lake.with_settings(silver_dedup=dedup_strategy),
        rebuilding=True,
    )
    bronze_counts, _ = run_concurrently(lake.spark, [count_bronze, rebuild])
    verify_row_counts(
        bronze_counts, rebuilt_lake.read_silver(), rebuilt_lake.read_quarantine()
    )
    versions.publish(lake.spark, rebuilt_lake.build)
    logger.info("readers now use %s", rebuilt_lake.build)
    return rebuilt_lake


def compare_gold(previous_lake: Lake, rebuilt_lake: Lake) -> DataFrame:
    """Count the unchanged, changed, missing and added rows per Gold table and date after a replay."""
    comparisons = []
    for table in GOLD_TABLES:
        for lake in (previous_lake, rebuilt_lake):
            require_path(lake.spark, lake.gold(table), f"The table {table.name}")
        parity_df = check_gold_parity(
            previous_lake.read_gold(table), rebuilt_lake.read_gold(table), table
        )
        comparisons.append(parity_df.select(F.lit(table.name).alias("table_name"), "*"))
    return reduce(DataFrame.union, comparisons).orderBy("table_name", "window_date")


def take_census(bronze: DataFrame, valid: Column, key: Sequence[str]) -> BronzeCounts:
    """Return Bronze's row count, the number of valid rows that are duplicates by `key`, and the latest ingest time."""
    duplicate_count = F.count_if(valid) - F.count_distinct(
        *(F.when(valid, F.col(name)) for name in key)
    )
    return BronzeCounts(
        *bronze.agg(
            F.count("*"), duplicate_count, F.unix_micros(F.max("_ingest_ts"))
        ).first()
    )


def verify_row_counts(
    bronze_counts: BronzeCounts, silver_df: DataFrame, quarantine_df: DataFrame
) -> None:
    """Raise `VerificationError` unless the Bronze count equals the sum of Silver, quarantined and duplicate rows."""
    within_cutoff = F.unix_micros("_ingest_ts") <= F.lit(
        bronze_counts.last_ingest_micros
    )
    silver_count = silver_df.where(within_cutoff).count()
    rejected_count = quarantine_df.where(within_cutoff).count()
    summary = f"{bronze_counts.rows} Bronze rows, {silver_count} kept, {rejected_count} rejected, {bronze_counts.duplicates} duplicates"
    if bronze_counts.rows != silver_count + rejected_count + bronze_counts.duplicates:
        raise VerificationError(f"the rebuild does not add up: {summary}")
    logger.info("the rebuild adds up: %s", summary)
