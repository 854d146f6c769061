"""The Gold job: a single stream that appends each finalized one-minute window to all Gold tables.

The stream's state holds partial aggregates (cells) for open windows (see `tillstream.operators.gold`). All of a
window's cells are emitted in the same batch and every table is derived from them, so Silver is read only once. Each
batch is committed atomically across tables (see `tillstream.sources.horizon`), so they always expose the same windows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.instants import period_end, utc_date
from tillstream.lake import Lake
from tillstream.operators.gold import GOLD_TABLES, GoldTable, pre_aggregate_for_tables
from tillstream.session import run_concurrently
from tillstream.sources import files, horizon, window_tables
from tillstream.sources.workspace import cached
from tillstream.streaming.flows import BatchSink, Flow
from tillstream.streaming.layers import silver_stream
from tillstream.streaming.watermarks import TimedInput


def flow(lake: Lake, tables: Sequence[GoldTable] = GOLD_TABLES) -> Flow:
    """The flow that keeps the given tables. Fails if Silver is missing or unfit."""
    kind = (
        "gold"
        if set(tables) == set(GOLD_TABLES)
        else "+".join(sorted(table.name for table in tables))
    )
    name = lake.revised(kind)
    checkpoint = lake.checkpoint(name)
    paths = {table: lake.gold(table) for table in tables}
    lateness = lake.settings.gold_lateness
    events = TimedInput(
        silver_stream(lake),
        "event_ts",
        lateness,
        checkpoint,
        deadline=period_end("event_ts"),
    )
    sink = BatchSink(
        tuple(paths.values()),
        WindowWriter(paths, files.join(lake.gold_folder, f"_{kind}.horizon")),
    )

    def build_stream(max_files: int | None) -> DataFrame:
        return pre_aggregate_for_tables(events.stream(max_files), tables)

    return Flow(
        name, build_stream, sink, checkpoint, inputs=(events,), revision=lake.revision
    )


class WindowWriter:
    """Append each batch's finalized windows to every table, then commit them.

    At startup a table may already contain some of these windows, from a batch interrupted by a crash or from an
    upsert made while they were still open. Those rows are overwritten until the stream passes all existing windows.
    """

    def __init__(self, paths: dict[GoldTable, str], horizon_file: str):
        self._paths = paths
        self._horizon_file = horizon_file
        self._may_overlap = set(paths)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if (end_second := self.write_uncommitted(batch_df)) is not None:
            horizon.advance(
                batch_df.sparkSession, next(iter(self._paths.values())), end_second
            )

    def write_uncommitted(self, batch_df: DataFrame) -> int | None:
        """Write a batch without committing it. Return the latest window end in epoch seconds, or None if it is empty."""
        with cached(batch_df.repartition("window_start")) as pre_agg_df:
            start_second, end_second, date_count = pre_agg_df.agg(
                F.unix_seconds(F.min("window_start")),
                F.unix_seconds(F.max("window_end")),
                F.size(F.collect_set(utc_date("window_start"))),
            ).first()
            if date_count:
                horizon.link_tables(
                    pre_agg_df.sparkSession,
                    list(self._paths.values()),
                    self._horizon_file,
                )
                write_tasks = [
                    partial(self._write, pre_agg_df, start_second, date_count, table)
                    for table in self._paths
                ]
                run_concurrently(pre_agg_df.sparkSession, write_tasks)
        return end_second

    def _write(
        self,
        pre_agg_df: DataFrame,
        start_second: int,
        date_count: int,
        table: GoldTable,
    ) -> None:
        spark = pre_agg_df.sparkSession
        path = self._paths[table]
        if table in self._may_overlap and window_tables.has_windows_since(
            spark, path, table.schema, start_second
        ):
            window_tables.replace_windows(table.from_cells(pre_agg_df), path)
        else:
            self._may_overlap.discard(table)
            window_tables.append_windows(table.from_cells(pre_agg_df), path, date_count)
