"""Helpers for building small test rows and tables. All events are synthetic."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NOON = datetime(2025, 9, 4, 12, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)


def at(minutes: float = 0, seconds: float = 0, days: int = 0) -> datetime:
    """Return a timestamp offset from `NOON`, the default event time in tests."""
    return NOON + timedelta(days=days, minutes=minutes, seconds=seconds)


def bronze_row(
    event_id: str | None = "a", event_ts: datetime | None = NOON, **overrides
) -> dict:
    """Build a valid bronze row ingested three seconds after its event time, then apply `overrides`."""
    return {
        "event_id": event_id,
        "event_ts": event_ts,
        "store_id": 101,
        "sku": "SKU001",
        "qty": 1,
        "price": 5.0,
        "channel": "web",
        "_ingest_ts": (event_ts or NOON) + 3 * SECOND,
        "_source_file": "landing/1.json",
    } | overrides


def silver_row(
    event_id: str = "a", event_ts: datetime = NOON, delay: int = 3, **overrides
) -> dict:
    row = (
        bronze_row(event_id, event_ts, _ingest_ts=event_ts + delay * SECOND) | overrides
    )
    delay = (row["_ingest_ts"] - EPOCH) // SECOND - (event_ts - EPOCH) // SECOND
    bucket = (
        "lt_5s"
        if delay < 5
        else "5_30s" if delay < 30 else "30_120s" if delay < 120 else "gte_120s"
    )
    return {
        "_run_id": "run-0",
        "_job_version": "v1.0",
        "ingest_date": row["_ingest_ts"].date(),
        "event_hour": event_ts.hour,
        "processing_delay_sec": delay,
        "delay_bucket": bucket,
        "event_date": event_ts.date(),
    } | row


def metrics_row(window_start: datetime = NOON, **overrides) -> dict:
    return {
        "window_start": window_start,
        "window_end": window_start + 60 * SECOND,
        "events_valid_count": 10,
        "avg_processing_delay_sec": 12.5,
        "p95_processing_delay_sec": 20,
        "latest_event_ts_seen": window_start + 59 * SECOND,
        "computed_at": window_start + 65 * SECOND,
        "window_date": window_start.date(),
    } | overrides


def event_json(event_id: object = "a", event_ts: object = NOON, **overrides) -> str:
    serialized_ts = event_ts.isoformat() if isinstance(event_ts, datetime) else event_ts
    fields = {
        name: value for name, value in bronze_row().items() if not name.startswith("_")
    }
    return json.dumps(
        fields | {"event_id": event_id, "event_ts": serialized_ts} | overrides,
        ensure_ascii=False,
    )


def line_rows(
    lines: list[str], source_file: str = "landing/1.json", arrived_at: datetime = NOON
) -> list[dict]:
    return [
        {
            "source_file": source_file,
            "line_no": line_no,
            "arrived_at": arrived_at,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def record_row(
    msg_offset: int,
    msg_value: bytes | None = b"{}",
    broker_ts: datetime = NOON,
    **overrides,
) -> dict:
    position = {"topic": "orders", "partition_no": 0, "msg_offset": msg_offset}
    return (
        position
        | {"broker_ts": broker_ts, "msg_key": None, "msg_value": msg_value}
        | overrides
    )


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_file(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path)
    temp_path.rename(path)


def add_file(table_dir: str | Path, rows: list[dict], schema: StructType) -> None:
    write_file(Path(table_dir) / f"{uuid.uuid4().hex}.parquet", rows, schema)


def write_landing_file(landing_dir: str, name: str, lines: list[str]) -> None:
    """Atomically write a JSON Lines file to a landing directory."""
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    temp_path = Path(landing_dir) / f".{name}"
    temp_path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    temp_path.rename(Path(landing_dir) / name)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    tuples = [tuple(row.values()) for row in records(df.select(*columns))]
    tuples.sort(key=lambda row: [(value is not None, value) for value in row])
    return tuples if len(columns) > 1 else [value for (value,) in tuples]


def get_data_file_mtimes(table_dir: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet file visible to table readers, keyed by relative path."""
    paths = {
        path.relative_to(table_dir): path for path in Path(table_dir).rglob("*.parquet")
    }
    return {
        str(name): path.stat().st_mtime_ns
        for name, path in paths.items()
        if not str(name).startswith("_")
    }


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def delete_last_commit(checkpoint: str) -> None:
    """Delete a test checkpoint's latest commit to simulate a crash between the last batch's write and its commit."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
