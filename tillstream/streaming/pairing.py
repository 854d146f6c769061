"""Validates that a stream's output matches its checkpoint.

Spark does not detect a mismatch. If the checkpoint is lost, it restarts at batch 0 and silently skips
every batch already in the output; if the output is lost, it continues as if the rows still existed.
Both are therefore marked with a shared token on the first start, which is checked on every restart.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from tillstream.errors import UnsafeTargetError
from tillstream.sources import files
from tillstream.sources.tables import SINK_LOG_DIR, is_file_sink_output

_MARKER_FILE = "_stream.json"
_RECOVERY_HINT = (
    "restore the missing half, or rebuild both in new folders with a cold replay"
)


@dataclass(frozen=True)
class StreamMarker:
    """Identifying metadata written to a stream's checkpoint and each of its outputs on the first start."""

    kind: str
    state_partitions: int
    token: str


def register_or_validate(
    spark: SparkSession,
    kind: str,
    state_partitions: int,
    checkpoint: str,
    output_paths: Sequence[str],
) -> None:
    """Write a shared marker to unused directories, or validate that used ones match each other and `kind`.

    An unmarked file sink output and checkpoint written by other code are adopted if they are at the same batch.
    """
    paths = [*output_paths, checkpoint]
    if not any(_is_used(spark, path) for path in paths) or _is_unmarked_pair(
        spark, checkpoint, output_paths
    ):
        marker_json = json.dumps(
            asdict(StreamMarker(kind, state_partitions, uuid.uuid4().hex))
        )
        for path in paths:
            files.write_text(spark, files.join(path, _MARKER_FILE), marker_json)
        return

    expected = read_marker(spark, checkpoint)
    if expected is None or not _is_used(spark, checkpoint):
        raise UnsafeTargetError(
            f"{', '.join(output_paths)} has no checkpoint of its own at {checkpoint}; {_RECOVERY_HINT}"
        )
    if expected.kind != kind:
        raise UnsafeTargetError(
            f"{checkpoint} belongs to a stream of the kind {expected.kind}, not {kind}"
        )
    for output_path in output_paths:
        if read_marker(spark, output_path) != expected:
            raise UnsafeTargetError(
                f"the checkpoint {checkpoint} has no output of its own at {output_path}; {_RECOVERY_HINT}"
            )
        if is_file_sink_output(spark, output_path) and not _is_in_sync(
            spark, checkpoint, output_path
        ):
            last_written = _last_written_batch(spark, output_path)
            last_committed = last_committed_batch(spark, checkpoint)
            raise UnsafeTargetError(
                f"{output_path} is at batch {last_written}, but {checkpoint} at {last_committed}; {_RECOVERY_HINT}"
            )


def read_marker(spark: SparkSession, path: str) -> StreamMarker | None:
    """Read the stream marker from a checkpoint or output directory, or return None if it has none."""
    text = files.read_text(spark, files.join(path, _MARKER_FILE))
    return StreamMarker(**json.loads(text)) if text else None


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """Return the ID of the last committed batch, or -1 if there is none."""
    return _last_batch(spark, files.join(checkpoint, "commits"))


def _last_written_batch(spark: SparkSession, output_path: str) -> int:
    return _last_batch(spark, files.join(output_path, SINK_LOG_DIR))


def _is_in_sync(spark: SparkSession, checkpoint: str, output_path: str) -> bool:
    """Return False if either side was restored from an older backup. The sink may only lead by an in-flight batch."""
    last_started = _last_batch(spark, files.join(checkpoint, "offsets"))
    return (
        last_committed_batch(spark, checkpoint)
        <= _last_written_batch(spark, output_path)
        <= last_started
    )


def _is_unmarked_pair(
    spark: SparkSession, checkpoint: str, output_paths: Sequence[str]
) -> bool:
    return (
        not any(read_marker(spark, path) for path in (checkpoint, *output_paths))
        and last_committed_batch(spark, checkpoint) >= 0
        and all(
            _is_in_sync(spark, checkpoint, output_path) for output_path in output_paths
        )
    )


def _last_batch(spark: SparkSession, log_dir: str) -> int:
    entries = (name.removesuffix(".compact") for name in files.names(spark, log_dir))
    return max((int(entry) for entry in entries if entry.isdigit()), default=-1)


def _is_used(spark: SparkSession, path: str) -> bool:
    return files.has_data(spark, path) or files.has_data(
        spark, files.join(path, SINK_LOG_DIR)
    )
