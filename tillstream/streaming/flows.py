"""Start and monitor a job's streaming queries."""

import logging
import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.errors import UnsafeTargetError
from tillstream.lake import Lake
from tillstream.session import is_local, temporary_options
from tillstream.sources import files, writers
from tillstream.sources.revisions import Revision
from tillstream.sources.workspace import cached
from tillstream.streaming import pace, pairing, progress
from tillstream.streaming.progress import BatchProgress
from tillstream.streaming.watermarks import BatchInput, TimedInput

logger = logging.getLogger(__name__)

BATCHES_KEPT_IN_MEMORY = 1000
POLL_SECONDS = 1

# Builds a streaming DataFrame given the maximum number of files per micro-batch; None means no limit.
StreamBuilder = Callable[[int | None], DataFrame]

# Defaults that the session config can override. RocksDB keeps state off the heap, and each batch uploads only
# its changelog. Session windows are merged before the shuffle to reduce skew from high-traffic stores.
STREAM_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# On local disk, renames are atomic and Hadoop already writes checksums. Spark's default checkpoint
# file manager would also spawn several processes for each file it writes.
LOCAL_DISK_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"

_start_lock = threading.Lock()


@dataclass(frozen=True)
class FileSink:
    """Spark's built-in Parquet sink, which commits each batch atomically and exactly once."""

    path: str
    partition_by: tuple[str, ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        return (self.path,)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        options = {
            "path": self.path,
            "compression": writers.compression(df.sparkSession),
        }
        return (
            df.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .options(**options)
        )


@dataclass(frozen=True)
class BatchSink:
    """A `foreachBatch` sink. `write` must be idempotent, because the last batch is replayed after a crash."""

    paths: tuple[str, ...]
    write: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode(self.output_mode).foreachBatch(self.write)


@dataclass(frozen=True)
class Flow:
    """A streaming query definition. `variant` distinguishes flows with the same name but incompatible checkpoints.

    `inputs` lists the watermarked sources in the order that `rows` uses them.
    `revision` pins the flow to one Silver revision. `feeds_streams` publishes backlog status to downstream streams.
    `lookups` are static tables joined to every batch. `run_flows` caches them for the duration of the run.
    """

    name: str
    rows: StreamBuilder
    sink: FileSink | BatchSink
    checkpoint: str
    variant: str | None = None
    inputs: tuple[TimedInput, ...] = ()
    revision: Revision | None = None
    feeds_streams: bool = False
    lookups: tuple[DataFrame, ...] = ()


def run_flows(
    lake: Lake,
    flows: Sequence[Flow],
    trigger: str | None = None,
    stop: threading.Event | None = None,
) -> list[BatchProgress]:
    """Run flows concurrently and return recent batch progress. If one fails, stop them all and raise its error.

    With a `trigger` interval, flows run until `stop` is set. Otherwise they process the available input and exit.

    On its first start, a flow processes the initial backlog as a single batch. The per-batch file limit applies
    after that. It delays rows but never causes them to be treated as late (see `watermarks` and `pace`).
    """
    stop, batches = stop or threading.Event(), deque(maxlen=BATCHES_KEPT_IN_MEMORY)

    def run_queries(selected_flows: Sequence[Flow], interval: str | None) -> list[Flow]:
        with RunningFlows(
            lake, [] if stop.is_set() else selected_flows, interval
        ) as running:
            batches.extend(running.batches(stop))
        return running.with_unread_ticks()

    with ExitStack() as cache_stack:
        for flow in flows:
            for lookup_df in flow.lookups:
                cache_stack.enter_context(cached(lookup_df))
        if trigger:
            while (
                new_flows := [
                    flow for flow in flows if not _has_committed_batch(lake, flow)
                ]
            ) and not stop.is_set():
                run_queries(new_flows, None)
                stop.wait(POLL_SECONDS)
        run_queries(run_queries(flows, trigger), None)
    return list(batches)


def partition_like_state_store(
    lake: Lake, checkpoint: str, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Co-partition a lookup table with the state store and sort it. Once cached, it is joined without being reshuffled."""
    marker = pairing.read_marker(lake.spark, checkpoint)
    num_partitions = (
        marker.state_partitions if marker else _get_state_partition_count(lake)
    )
    return lookup_df.repartition(num_partitions, join_key).sortWithinPartitions(
        join_key
    )


class RunningFlows:
    """Context manager that starts and stops flows, first registering or validating each output/checkpoint pairing."""

    def __init__(self, lake: Lake, flows: Sequence[Flow], trigger: str | None):
        self._lake = lake
        self._flows = flows
        self._trigger = trigger
        self._queries: list[_RunningQuery] = []

    def __enter__(self) -> "RunningFlows":
        lake = self._lake
        for flow in self._flows:
            kind = flow.variant or flow.name
            pairing.register_or_validate(
                lake.spark,
                kind,
                _get_state_partition_count(lake),
                flow.checkpoint,
                flow.sink.paths,
            )
        with ExitStack() as cleanup_stack:
            cleanup_stack.push(self)
            for flow in self._flows:
                self._queries.append(_RunningQuery(lake, flow, self._trigger))
            cleanup_stack.pop_all()
        return self

    def __exit__(self, *exc_info: object) -> None:
        for query in self._queries:
            query.stream.stop()

    def batches(self, stop: threading.Event) -> Iterator[BatchProgress]:
        """Yield progress for each completed batch until all queries terminate or `stop` is set."""
        active_queries = list(self._queries)
        while active_queries and not stop.is_set():
            for query in list(active_queries):
                terminated = query.stream.awaitTermination(POLL_SECONDS)
                yield from query.new_batches()
                if terminated:
                    active_queries.remove(query)
                if terminated and not self._trigger:
                    query.finish()

    def catch_up(self) -> list[BatchProgress]:
        """Block until all available input is processed and watermarks have advanced, then return the batch progress."""
        batches = []
        for query in self._queries:
            while new_batches := query.drain():
                batches += new_batches
        return batches

    def with_unread_ticks(self) -> list[Flow]:
        """Return the flows that processed all their input but need one more run to advance their watermarks."""
        return [query.flow for query in self._queries if query.ended_with_tick]


class _RunningQuery:
    """A flow's active streaming query, with per-batch watermark, backlog and progress tracking."""

    def __init__(self, lake: Lake, flow: Flow, trigger: str | None):
        self.flow, self.ended_with_tick = flow, False
        self._lake = lake
        self._is_continuous = bool(trigger)
        self._is_behind = True
        self._last_batch = pairing.last_committed_batch(lake.spark, flow.checkpoint)
        self._max_files = (
            lake.settings.max_files_per_trigger if self._last_batch >= 0 else None
        )
        self._writers = pace.UpstreamMonitor(
            lake.spark,
            [path for source in flow.inputs for path in source.table.folders],
        )
        self._require_own_revision()
        writer = (
            flow.sink.writer(flow.rows(self._max_files))
            .queryName(f"{flow.name}-{uuid.uuid4().hex[:8]}")
            .option("checkpointLocation", flow.checkpoint)
            .trigger(
                **({"processingTime": trigger} if trigger else {"availableNow": True})
            )
        )
        if self._max_files and flow.feeds_streams:
            pace.init_backlog_status(lake.spark, *flow.sink.paths, self._last_batch)
        if self._is_continuous:
            self._tick(caught_up=False)
        self._started_at = datetime.now(UTC)
        # A query copies the session config at startup, so the overrides are only needed during start().
        with _start_lock, temporary_options(
            lake.spark, _build_stream_options(lake, flow)
        ):
            self.stream: StreamingQuery = writer.start()

    def new_batches(self) -> Iterator[BatchProgress]:
        self._require_own_revision()
        # Without watermark ticks, no batch follows a final one that exactly hit the file limit.
        # An idle query is then the only sign that the flow has caught up.
        is_idle = self._is_behind and progress.is_idle(self.stream)
        for report in progress.get_progress_since(self.stream, self._last_batch):
            self._last_batch, is_idle = report.batchId, False
            batch_input = BatchInput(
                self._lake.spark, self.flow.inputs, self.flow.checkpoint, report
            )
            for source in self.flow.inputs:
                source.hold(report)
            below_file_limit = not batch_input.is_cut_short(self._max_files)
            self._note_pace(
                self._writers.caught_up_since(datetime.fromisoformat(report.timestamp))
                and below_file_limit
            )
            if self._is_continuous:
                self._tick(caught_up=not self._is_behind)
            if not below_file_limit:
                logger.warning(
                    "%s is at its limit of files; minutes stay open until it has caught up",
                    self.flow.name,
                )
            batch = BatchProgress.of(
                self.flow.name, report, batch_input.rows(), batch_input.late_rows()
            )
            progress.write_progress(self._lake.spark, self._lake.progress, batch)
            yield batch
        if is_idle and not any(source.is_holding() for source in self.flow.inputs):
            self._note_pace(caught_up=True)

    def finish(self) -> None:
        """Update backlog status after an `availableNow` run, and emit any watermark ticks if caught up."""
        self._note_pace(self._writers.caught_up_since(self._started_at))
        self.ended_with_tick = not self._is_behind and self._tick(caught_up=True)

    def drain(self) -> list[BatchProgress]:
        # Wait twice: the first call can return based on a file listing that began before the latest files arrived.
        for _ in range(2):
            self.stream.processAllAvailable()
        return list(self.new_batches())

    def _tick(self, caught_up: bool) -> bool:
        return any([source.tick(caught_up) for source in self.flow.inputs])

    def _note_pace(self, caught_up: bool) -> None:
        self._is_behind = not caught_up
        if self.flow.feeds_streams:
            pace.update_backlog_status(
                self._lake.spark,
                *self.flow.sink.paths,
                self._last_batch,
                self._is_behind,
            )

    def _require_own_revision(self) -> None:
        if self.flow.revision is not None and self.flow.revision != self._lake.revision:
            raise UnsafeTargetError(
                f"Silver was repaired under the stream {self.flow.name}; start it again"
            )


def _has_committed_batch(lake: Lake, flow: Flow) -> bool:
    return pairing.last_committed_batch(lake.spark, flow.checkpoint) >= 0


def _build_stream_options(lake: Lake, flow: Flow) -> dict[str, str]:
    spark = lake.spark
    defaults = STREAM_OPTIONS | (
        LOCAL_DISK_OPTIONS if files.is_on_local_disk(spark, flow.checkpoint) else {}
    )
    unset_options = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return unset_options | {
        _SHUFFLE_PARTITIONS: str(_get_state_partition_count(lake)),
        _WATERMARK_POLICY: "min",
    }


def _get_state_partition_count(lake: Lake) -> int:
    """Return a new stream's state partition count. The local default is capped at one per core to avoid overhead."""
    spark = lake.spark
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    default = (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else shuffle_partitions
    )
    return lake.settings.state_partitions or default
