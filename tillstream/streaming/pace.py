"""Signals to downstream readers that a stream is still working through a backlog.

A stream throttled by its per-batch file limit splits one upstream commit into several commits that all cover the
same time range. Downstream readers must not advance their watermarks between those commits either.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillstream.sources import files
from tillstream.sources.tables import SINK_LOG_DIR

_STATUS_FILE = "_pace.json"


@dataclass(frozen=True)
class BacklogStatus:
    """IDs of the writer's latest batches that ended without a backlog (`caught_up`) and with one (`behind`)."""

    caught_up: int
    behind: int = -1


def init_backlog_status(
    spark: SparkSession, output_path: str, last_batch_id: int
) -> None:
    """Signal that batches after `last_batch_id` may be partial. Without a status, all batches count as complete."""
    if _read_backlog_status(spark, output_path) is None:
        _write(spark, output_path, BacklogStatus(last_batch_id))


def update_backlog_status(
    spark: SparkSession, output_path: str, batch_id: int, has_backlog: bool
) -> None:
    if status := _read_backlog_status(spark, output_path):
        _write(
            spark,
            output_path,
            (
                replace(status, behind=batch_id)
                if has_backlog
                else replace(status, caught_up=batch_id)
            ),
        )


class UpstreamMonitor:
    """Tracks the backlog status of the writers to a stream's input directories."""

    def __init__(self, spark: SparkSession, folders: Sequence[str]):
        self._spark, self._folders = spark, folders
        self._setbacks: list[int] | None = None
        self._calm_since: datetime | None = None
        self._look()

    def caught_up_since(self, timestamp: datetime) -> bool:
        """Return whether no writer has had a backlog since `timestamp`, so a file listing then split no commit."""
        self._look()
        return self._calm_since is not None and self._calm_since <= timestamp

    def _look(self) -> None:
        statuses = {
            folder: status
            for folder in self._folders
            if (status := _read_backlog_status(self._spark, folder))
        }
        backlog_batch_ids = [
            status.behind for status in statuses.values() if status.behind >= 0
        ]
        if any(
            self._may_be_behind(folder, status) for folder, status in statuses.items()
        ):
            self._calm_since = None
        elif self._calm_since is None or backlog_batch_ids != self._setbacks:
            self._calm_since = datetime.now(UTC)
        self._setbacks = backlog_batch_ids

    def _may_be_behind(self, folder: str, status: BacklogStatus) -> bool:
        """Return whether a writer may have a backlog. A batch commits just before its writer knows if it was partial."""
        next_log_path = files.join(folder, SINK_LOG_DIR, str(status.caught_up + 1))
        return status.behind > status.caught_up or any(
            files.exists(self._spark, next_log_path + suffix)
            for suffix in ("", ".compact")
        )


def _read_backlog_status(spark: SparkSession, output_path: str) -> BacklogStatus | None:
    text = files.read_text(spark, files.join(output_path, _STATUS_FILE))
    return BacklogStatus(**json.loads(text)) if text else None


def _write(spark: SparkSession, output_path: str, status: BacklogStatus) -> None:
    files.write_text_atomic(
        spark, files.join(output_path, _STATUS_FILE), json.dumps(asdict(status))
    )
