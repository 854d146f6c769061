"""Batch jobs that repair or backfill stored Silver and Gold tables. Each is safe to rerun after a failure.

A Silver table that no stream has used is repaired in place. A live table gets a new revision instead: its files are
kept, Gold and the Silver monitors are recomputed in new directories, and readers switch over atomically.
Stop the Silver streams first. They resume with their previous settings without writing duplicates.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.config import DedupStrategy
from tillstream.errors import ConfigurationError, UnsafeTargetError
from tillstream.functions.instants import in_date_range, utc_date
from tillstream.lake import Lake
from tillstream.operators import silver
from tillstream.operators.gold import GOLD_TABLES, GoldTable, pre_aggregate_for_tables
from tillstream.operators.skew import except_all, anti_join_large
from tillstream.session import run_concurrently
from tillstream.sources import files, horizon, revisions, writers
from tillstream.sources.revisions import RunExclusion
from tillstream.sources.tables import is_file_sink_output, read_table, require_path
from tillstream.sources.window_tables import replace_windows
from tillstream.sources.workspace import materialize
from tillstream.streaming import gold, monitors, pairing
from tillstream.streaming.flows import Flow, run_flows
from tillstream.streaming.silver import append_new_events, resolve_dedup_method

logger = logging.getLogger(__name__)


class SilverRepair:
    """Context manager that groups changes to Silver. In a live lake, they are published only on successful exit."""

    def __init__(self, lake: Lake):
        self._published = self._lake = lake
        self._stream_batch = self._last_stream_batch()
        self._gold_tables = [
            table for table in GOLD_TABLES if self._has_stream(lake.gold(table))
        ]
        self._monitors = [
            name
            for name in monitors.OF_SILVER
            if self._has_stream(lake.monitor(lake.revised(name)))
        ]
        self._is_live = bool(
            self._gold_tables
            or self._monitors
            or lake.revision.name
            or self._has_stream(lake.silver)
        )
        if (
            self._is_live
            and resolve_dedup_method(lake, DedupStrategy.EVENT_ID)
            == DedupStrategy.CONTENT
        ):
            raise ConfigurationError(
                "repairs go by event id; replay a Silver that is deduplicated by content"
            )
        if self._is_live and (lake.settings.gold_path or lake.settings.metrics_path):
            raise ConfigurationError(
                "a repair counts Gold afresh in new folders; unset gold_path and metrics_path"
            )

    def __enter__(self) -> "SilverRepair":
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if exc_type is None and self._lake.draft:
            self._publish()

    def backfill(self, first: date, last: date) -> None:
        """Rebuild only the event dates from `first` to `last`, inclusive, from Bronze and the readmitted events.

        Scans all of Bronze, because an event's first delivery may have any date. An event ID already in Silver
        outside the range is left in place and not inserted again.
        """
        lake = self._lake
        if first > last:
            raise ConfigurationError(
                f"the range starts on {first}, after its end on {last}"
            )
        require_path(lake.spark, lake.silver, "Silver")
        writers.recover_interrupted_swaps(lake.spark, lake.silver)
        silver_df = lake.read_silver()
        in_range = F.col("event_date").between(first, last)
        events_df = _events_in_date_range(
            lake, silver_df.where(~in_range).select("event_id"), first, last
        )
        if self._is_live:
            rebuilt_df = silver.to_silver_increment(
                events_df, silver.new_run_id(), (last - first).days + 1
            )
            run_ids = silver_df.where(in_range).agg(F.collect_set("_run_id")).first()[0]
            exclusion = RunExclusion(
                first.isoformat(), last.isoformat(), sorted(run_ids)
            )
            self._lake = with_additions(lake, rebuilt_df, [exclusion])
        else:
            rebuilt_df = silver.to_silver_by_date(events_df, silver.new_run_id())
            dates = map(
                date.fromordinal, range(first.toordinal(), last.toordinal() + 1)
            )
            backup_path = writers.overwrite_date_partitions(
                rebuilt_df, lake.silver, "event_date", dates
            )
            logger.info(
                "rebuilt Silver from %s to %s; the former partitions are in %s",
                first,
                last,
                backup_path,
            )

    def merge(self, bronze: DataFrame) -> str:
        """Merge a batch of Bronze rows into Silver and the quarantine, and return the inserted rows' `_run_id`.

        The merge is insert-only: existing events and already quarantined rejects are skipped. If the Silver job
        writes the quarantine, Bronze's rejects are left to that job and no other rejects can be added.
        """
        lake, run_id = self._lake, silver.new_run_id()
        rejected_df = bronze.where(~lake.accepts()).select(schemas.BRONZE.names)
        tasks = [partial(self._add_new_events, bronze, run_id)]
        if not is_file_sink_output(lake.spark, lake.quarantine):
            quarantine_df = writers.rebalance_by_partition(
                silver.to_quarantine(_not_in_quarantine(lake, rejected_df), run_id),
                "ingest_date",
            )
            tasks.append(
                partial(writers.append, quarantine_df, lake.quarantine, "ingest_date")
            )
        elif not _not_in_bronze(lake, rejected_df).isEmpty():
            raise UnsafeTargetError(
                f"only the Silver job can write to {lake.quarantine}, and Bronze lacks some of these rejects;"
                " set quarantine_path to another folder"
            )
        run_concurrently(lake.spark, tasks)
        return run_id

    def _add_new_events(self, bronze: DataFrame, run_id: str) -> None:
        lake = self._lake
        if not self._is_live:
            append_new_events(lake, bronze, run_id)
            return
        new_events_df = materialize(
            silver.new_events(bronze.where(lake.accepts()), lake.read_silver())
        )
        if date_count := new_events_df.select(utc_date("event_ts")).distinct().count():
            self._lake = with_additions(
                lake, silver.to_silver_increment(new_events_df, run_id, date_count)
            )

    def _publish(self) -> None:
        lake = self._lake
        monitor_flows: list[Flow] = [
            monitors.MONITORS[name](lake) for name in self._monitors
        ]
        run_flows(
            lake,
            monitor_flows
            + ([gold.flow(lake, self._gold_tables)] if self._gold_tables else []),
        )
        published = self._published.revision.additions
        if (
            self._last_stream_batch() != self._stream_batch
            or lake.draft.additions[: len(published)] != published
        ):
            raise UnsafeTargetError(
                "Silver was written to during the repair; stop its job and repair again"
            )
        revisions.publish(lake.spark, lake.silver, lake.draft)
        logger.info(
            "readers now use revision %s of Silver, and Gold in %s",
            lake.draft.name,
            lake.gold_folder,
        )

    def _has_stream(self, output: str) -> bool:
        spark = self._lake.spark
        return pairing.read_marker(spark, output) is not None or is_file_sink_output(
            spark, output
        )

    def _last_stream_batch(self) -> int:
        return pairing.last_committed_batch(
            self._lake.spark, self._lake.checkpoint("silver")
        )


def backfill_silver(lake: Lake, first: date, last: date) -> None:
    with SilverRepair(lake) as repair:
        repair.backfill(first, last)


def merge_into_silver(lake: Lake, bronze: DataFrame) -> str:
    with SilverRepair(lake) as repair:
        return repair.merge(bronze)


def with_additions(
    lake: Lake, rows: DataFrame, withdrawals: Sequence[RunExclusion] = ()
) -> Lake:
    """Write `rows` to a draft Silver revision and return a lake that uses the draft.

    `rows` must not duplicate any event ID that remains in Silver after `withdrawals` are applied.
    """
    draft = lake.revision.successor(list(withdrawals))
    output_dir = draft.row_folders(lake.silver)[-1]
    codec = writers.compression(lake.spark)
    writers.create(rows, output_dir, "event_date", codec=codec)
    new_ids_df = read_table(lake.spark, output_dir, schemas.SILVER).select("event_id")
    for exclusion in withdrawals:
        new_ids_df = new_ids_df.join(
            lake.read_silver().where(exclusion.covers()), "event_id", "left_anti"
        )
    writers.create(new_ids_df, draft.new_id_folders(lake.silver)[-1], codec=codec)
    return replace(lake, draft=draft)


def upsert_gold(
    lake: Lake, events_df: DataFrame, tables: Sequence[GoldTable] = GOLD_TABLES
) -> None:
    """Recompute and upsert every minute window in `events_df`, including late-arriving rows.

    `events_df` must contain all Silver rows for those windows. Only the affected date partitions are rewritten.
    """
    pre_agg_df = materialize(pre_aggregate_for_tables(events_df, tables))
    paths = {table: lake.gold(table) for table in tables}
    upserts = [
        partial(replace_windows, table.from_cells(pre_agg_df), path)
        for table, path in paths.items()
    ]
    run_concurrently(lake.spark, upserts)
    if (
        max_window_end_sec := pre_agg_df.agg(
            F.unix_seconds(F.max("window_end"))
        ).first()[0]
    ) is not None:
        for path in paths.values():
            horizon.advance(lake.spark, path, max_window_end_sec)


def readmit(
    rejected_df: DataFrame, accepted_df: DataFrame, output_dir: str
) -> DataFrame:
    """Split rejects into `readmitted` and `remaining` tables in a new directory, and return the readmitted rows."""
    readmitted_path = files.join(output_dir, "readmitted")
    recovered_df = silver.find_recoverable_rejects(rejected_df, accepted_df)
    writers.create(recovered_df, readmitted_path)
    readmitted_df = read_table(
        rejected_df.sparkSession, readmitted_path, recovered_df.schema
    )
    writers.create(
        silver.get_remaining_rejects(rejected_df, readmitted_df),
        files.join(output_dir, "remaining"),
    )
    return readmitted_df


def readmit_into_silver(lake: Lake) -> None:
    """Permanently add quarantined events to Silver if their only error is a misspelled channel.

    They are first persisted alongside Bronze, so backfills and replays prefer them to later rows with the same ID.
    """
    with SilverRepair(lake) as repair:
        id_sources = [
            lake.read_bronze().where(lake.accepts()),
            lake.read_silver(),
            lake.read_readmissions(),
        ]
        existing_ids_df = reduce(
            DataFrame.union, (df.select("event_id") for df in id_sources)
        )
        writers.append(
            silver.find_recoverable_rejects(
                lake.read_quarantine(), existing_ids_df
            ).where(lake.accepts()),
            lake.readmissions,
        )
        repair.merge(lake.read_readmissions())


def _events_in_date_range(
    lake: Lake, excluded_ids_df: DataFrame, first: date, last: date
) -> DataFrame:
    accepted_df = lake.read_bronze().where(lake.accepts())
    if not files.exists(lake.spark, lake.readmissions):
        return silver.new_events_in_date_range(
            accepted_df, excluded_ids_df, first, last
        )
    readmitted_df = lake.read_readmissions()
    bronze_events_df = silver.new_events_in_date_range(
        accepted_df,
        excluded_ids_df.union(readmitted_df.select("event_id")),
        first,
        last,
    )
    readmitted_in_range_df = readmitted_df.where(in_date_range("event_ts", first, last))
    return bronze_events_df.unionByName(
        anti_join_large(readmitted_in_range_df, excluded_ids_df, "event_id")
    )


def _not_in_quarantine(lake: Lake, rejected_df: DataFrame) -> DataFrame:
    if not files.has_data(lake.spark, lake.quarantine):
        return rejected_df
    min_ingest_date = rejected_df.agg(F.min(utc_date("_ingest_ts"))).first()[0]
    return except_all(
        rejected_df,
        lake.read_quarantine().where(F.col("ingest_date") >= F.lit(min_ingest_date)),
    )


def _not_in_bronze(lake: Lake, rejected_df: DataFrame) -> DataFrame:
    min_ingest_ts = F.timestamp_micros(
        F.lit(rejected_df.agg(F.unix_micros(F.min("_ingest_ts"))).first()[0]).cast(
            "long"
        )
    )
    return except_all(
        rejected_df,
        lake.read_bronze().where(
            ~lake.accepts() & (F.col("_ingest_ts") >= min_ingest_ts)
        ),
    )
