"""Watermarks that avoid data loss when a stream is rate-limited by files per batch.

Spark advances the watermark after every batch. All files in one upstream commit cover the same time range, so if
the file limit splits a commit across batches, the first batch would make the rest late. A rate-limited stream
therefore has a second watermark, and Spark uses the minimum of the two. The second is driven by *ticks*: small
control files holding the maximum event time read, which the job writes whenever it has caught up with its input.
"""

import json
from collections import deque
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import SourceProgress, StreamingQueryProgress

from tillstream.operators.windows import (
    STREAM_CLOCK,
    from_stream_clock,
    to_stream_clock,
)
from tillstream.sources import files
from tillstream.streaming.layers import TableStream

# Each tick is consumed by the next batch. A run retains this many of its own ticks and deletes older ones.
MAX_RETAINED_TICKS = 1000


class TimedInput:
    """A streaming input with a watermark on `time_column`, delayed by `limit`.

    A row is late once the watermark reaches its `deadline`, which defaults to the row's event time.
    """

    def __init__(
        self,
        table: TableStream,
        time_column: str,
        limit: str,
        checkpoint: str,
        deadline: Column | None = None,
    ):
        self.table = table
        self._spark = table.spark
        self._time_column = time_column
        self._limit = limit
        self._deadline = F.col(time_column) if deadline is None else deadline
        self._ticks = files.join(checkpoint, f"_ticks-{time_column.strip('_')}")
        self._held_file = files.join(self._ticks, "_held")
        self._written: deque[files.OwnFolder] = deque()

    def stream(self, max_files: int | None) -> DataFrame:
        """Return the input as a streaming DataFrame with a watermarked `STREAM_CLOCK` column."""
        files.make_dir(self._spark, self._ticks)
        event_time = F.col(self._time_column)
        stream_clock = F.col(STREAM_CLOCK)
        # Ticks have a null event time, which distinguishes them from data rows in a way the optimizer cannot infer.
        ticks_df = self._spark.readStream.schema(
            f"micros long, {self._time_column} timestamp"
        ).json(self._ticks)
        ticks_df = ticks_df.select(
            event_time,
            to_stream_clock(F.timestamp_micros("micros")).alias(STREAM_CLOCK),
        )
        data_df = self.table(max_files).withColumn(
            STREAM_CLOCK, to_stream_clock(event_time)
        )
        if max_files:
            data_df = data_df.observe(
                self._time_column, F.unix_micros(F.max(event_time)).alias("latest")
            )
        watermarked_df = data_df.unionByName(
            ticks_df, allowMissingColumns=True
        ).withWatermark(STREAM_CLOCK, self._limit)
        # A checkpoint requires the same sources on every start, so keep the second branch even without a file limit.
        control_df = (
            ticks_df.withWatermark(STREAM_CLOCK, self._limit) if max_files else ticks_df
        )
        # The partition ID check blocks predicate pushdown, which would filter out ticks before the watermarks see them.
        is_data_row = (F.coalesce(event_time, stream_clock) != stream_clock) & (
            F.spark_partition_id() >= 0
        )
        return watermarked_df.unionByName(control_df, allowMissingColumns=True).where(
            is_data_row
        )

    def hold(self, report: StreamingQueryProgress) -> None:
        """Persist a rate-limited batch's maximum event time, so it survives restarts until a tick emits it."""
        metrics = report.observedMetrics.get(self._time_column)
        if metrics and metrics["latest"] is not None:
            pending_micros = self._held()
            if pending_micros is None or pending_micros < metrics["latest"]:
                files.write_text_atomic(
                    self._spark, self._held_file, str(metrics["latest"])
                )

    def tick(self, caught_up: bool) -> bool:
        """Emit the pending event time if caught up, else just trigger a batch. Return False if nothing is pending."""
        pending_micros = self._held()
        if pending_micros is None:
            return False
        tick_file = files.OwnFolder(self._spark, self._ticks, "tick")
        files.write_text_atomic(
            self._spark,
            tick_file.path,
            json.dumps({"micros": pending_micros if caught_up else None}),
        )
        if caught_up:
            files.write_text_atomic(self._spark, self._held_file, "")
        self._written.append(tick_file)
        if len(self._written) > MAX_RETAINED_TICKS:
            self._written.popleft().discard()
        return True

    def is_holding(self) -> bool:
        return self._held() is not None

    def count_late(self, paths: Sequence[str], watermark_ms: int) -> int:
        """Count the rows in `paths` that the watermark drops. Spark's own metric is measured after aggregation.

        The predicate on the time column lets the scan skip row groups that contain no late rows.
        """
        if not paths or not watermark_ms:
            return 0
        watermark = from_stream_clock(F.timestamp_millis(F.lit(watermark_ms)))
        is_late = (F.col(self._time_column) <= watermark) & (
            self._deadline <= watermark
        )
        return self.table.read_files(paths).where(is_late).count()

    def _held(self) -> int | None:
        text = files.read_text(self._spark, self._held_file)
        return int(text) if text else None


class BatchInput:
    """The input consumed by one completed batch, as recorded in the stream's checkpoint. Excludes ticks."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: Sequence[TimedInput],
        checkpoint: str,
        report: StreamingQueryProgress,
    ):
        self._spark = spark
        self._inputs = inputs
        self._checkpoint = checkpoint
        self._report = report

    def rows(self) -> int:
        return sum(source.numInputRows for _, _, source in self._sources())

    def is_cut_short(self, max_files: int | None) -> bool:
        """Return whether the batch reached the file limit, meaning more files may be pending."""
        return bool(max_files) and any(
            len(self._files(source_id, source))
            >= max_files * (stream_input.table.limit_factor if stream_input else 1)
            for stream_input, source_id, source in self._sources()
        )

    def late_rows(self) -> int:
        """Count the rows dropped as late. Spark filters late rows using the previous batch's watermark."""
        previous_offsets = files.read_text(
            self._spark,
            files.join(self._checkpoint, "offsets", str(self._report.batchId - 1)),
        )
        if not previous_offsets or not self._inputs:
            return 0
        watermark_ms = json.loads(previous_offsets.splitlines()[1])["batchWatermarkMs"]
        return sum(
            stream_input.count_late(self._files(*source), watermark_ms)
            for stream_input, *source in self._sources()
        )

    def _sources(self) -> Iterator[tuple[TimedInput | None, int, SourceProgress]]:
        """Match data sources to inputs. Spark numbers sources in plan order: each input's folders, then its ticks."""
        if not self._inputs:
            return (
                (None, source_id, source)
                for source_id, source in enumerate(self._report.sources)
            )
        source_inputs = [
            source_input
            for stream_input in self._inputs
            for source_input in [stream_input] * len(stream_input.table.folders)
            + [None]
        ]
        indexed_sources = enumerate(
            zip(source_inputs, self._report.sources, strict=True)
        )
        return (
            (stream_input, source_id, source)
            for source_id, (stream_input, source) in indexed_sources
            if stream_input
        )

    def _files(self, source_id: int, source: SourceProgress) -> list[str]:
        if (
            source.endOffset == source.startOffset
            or "logOffset" not in source.endOffset
        ):
            return []
        offset = int("".join(filter(str.isdigit, source.endOffset)))
        log_path = files.join(self._checkpoint, "sources", str(source_id), str(offset))
        if log_text := files.read_text(self._spark, log_path):
            return [
                unquote(json.loads(line)["path"]) for line in log_text.splitlines()[1:]
            ]
        compacted_log_df = self._spark.read.schema("path string, batchId long").json(
            f"{log_path}.compact"
        )
        return [
            unquote(row.path)
            for row in compacted_log_df.where(F.col("batchId") == offset).collect()
        ]
