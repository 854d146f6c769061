"""Per-batch progress metrics for streaming queries.

Metrics are logged and stored as one small JSON file per batch, in daily directories so old data can be expired.
"""

import json
import logging
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillstream.operators.windows import CLOCK_OFFSET
from tillstream.sources import files
from tillstream.sources.tables import require_path

logger = logging.getLogger(__name__)

# Name of the observation that holds a stream's `rejected_rows` and `ahead_rows` metrics.
REJECTS_METRIC = "rejects"

_PROGRESS_SCHEMA = """
    stream string, batch_id long, started_at timestamp, duration_ms long, input_rows long, rows_per_sec double,
    watermark timestamp, state_rows long, state_rows_removed long, state_bytes long, late_rows long,
    rejected_rows long, ahead_rows long
"""


@dataclass(frozen=True)
class BatchProgress:
    """Metrics for one completed micro-batch.

    `late_rows` counts input rows dropped by the watermark, including duplicates. `rejected_rows` counts quarantined
    rows, and `ahead_rows` the subset rejected only for a future timestamp (clock skew).
    """

    stream: str
    batch_id: int
    started_at: str
    duration_ms: int
    input_rows: int
    rows_per_sec: float
    watermark: str | None
    state_rows: int
    state_rows_removed: int
    state_bytes: int
    late_rows: int
    rejected_rows: int
    ahead_rows: int

    @classmethod
    def of(
        cls,
        stream_name: str,
        report: StreamingQueryProgress,
        input_rows: int,
        late_rows: int,
    ) -> "BatchProgress":
        state_operators = report.stateOperators
        reject_metrics = report.observedMetrics.get(REJECTS_METRIC) or {
            "rejected_rows": 0,
            "ahead_rows": 0,
        }
        return cls(
            stream=stream_name,
            batch_id=report.batchId,
            started_at=report.timestamp,
            duration_ms=report.batchDuration,
            input_rows=input_rows,
            rows_per_sec=1000 * input_rows / max(report.batchDuration, 1),
            watermark=_normalize_watermark(report.eventTime.get("watermark")),
            state_rows=sum(op.numRowsTotal for op in state_operators),
            state_rows_removed=sum(op.numRowsRemoved for op in state_operators),
            state_bytes=sum(op.memoryUsedBytes for op in state_operators),
            late_rows=late_rows,
            rejected_rows=reject_metrics["rejected_rows"],
            ahead_rows=reject_metrics["ahead_rows"],
        )

    @property
    def watermark_is_ahead(self) -> bool:
        """Whether the watermark was later than the batch start time. Both are ISO-8601 strings in UTC."""
        return self.watermark is not None and self.watermark > self.started_at

    def __str__(self) -> str:
        return (
            f"{self.stream} batch {self.batch_id}: {self.input_rows} rows in {self.duration_ms} ms,"
            f" {self.late_rows} dropped as late, {self.rejected_rows} rejected ({self.ahead_rows} as ahead),"
            f" {self.state_rows} keys remembered, {self.state_rows_removed} forgotten, watermark {self.watermark}"
        )


def get_progress_since(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    """Return the progress reports for batches completed after `batch_id`."""
    last_report = query.lastProgress
    if (
        last_report is None
        or last_report.batchId - (0 if _is_batch_report(last_report) else 1) <= batch_id
    ):
        return []
    return [
        report
        for report in query.recentProgress
        if _is_batch_report(report) and report.batchId > batch_id
    ]


def is_idle(query: StreamingQuery) -> bool:
    """Return whether the query's latest trigger found no new data."""
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]


def write_progress(
    spark: SparkSession, progress_dir: str, progress: BatchProgress
) -> None:
    logger.info("%s", progress)
    if progress.watermark_is_ahead:
        logger.warning(
            "%s drops current events as late: a fast clock moved its watermark",
            progress.stream,
        )
    batch_date = progress.started_at.partition("T")[0]
    path = files.join(
        progress_dir, batch_date, f"{progress.stream}-{progress.batch_id:010d}.json"
    )
    files.write_text(spark, path, json.dumps(asdict(progress)))


def read_progress(spark: SparkSession, progress_dir: str) -> DataFrame:
    """Read all stored batch metrics, with one column per `BatchProgress` field."""
    require_path(spark, progress_dir, "The record of batches")
    return spark.read.schema(_PROGRESS_SCHEMA).json(
        progress_dir, recursiveFileLookup=True
    )


def _normalize_watermark(raw_watermark: str | None) -> str | None:
    """Subtract the stream clock offset from a watermark, or return None if it has not advanced yet."""
    watermark = np.datetime64((raw_watermark or "1970").strip("+Z"), "ms")
    return (
        f"{watermark - np.timedelta64(CLOCK_OFFSET.days, 'D')}Z"
        if watermark.astype(int)
        else None
    )


def _is_batch_report(report: StreamingQueryProgress) -> bool:
    """Return whether a report is for an executed batch. Idle streams also report, using the next batch ID."""
    return "addBatch" in report.durationMs
