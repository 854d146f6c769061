"""Streaming monitors for the feeds and layers. Each writes one table under the lake's `monitors` directory."""

import json
from collections import deque
from collections.abc import Callable
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.config import LandingFormat
from tillstream.errors import ConfigurationError
from tillstream.functions.instants import period_end, shift_timestamp
from tillstream.lake import Lake
from tillstream.operators import latency, quality, stores
from tillstream.operators.feed_pairs import (
    HotTexts,
    digest_lines,
    digest_records,
    find_hot_keys,
    join_digests,
    update_hot_keys,
)
from tillstream.operators.skew import first_per_key
from tillstream.operators.windows import CLOCK_OFFSET, STREAM_CLOCK
from tillstream.sources import files, versions, writers
from tillstream.sources.tables import read_table, infer_schema
from tillstream.streaming import dedup
from tillstream.streaming.flows import BatchSink, FileSink, Flow, StreamBuilder
from tillstream.streaming.layers import bronze_stream, silver_stream, table_stream
from tillstream.streaming.watermarks import TimedInput

# Retain old versions of an upserted table for this many batches so in-flight reads can finish.
VERSIONS_KEPT = 10


def latency_alerts(lake: Lake) -> Flow:
    """Build a flow that emits an alert for each closed minute whose p95 latency is at warning level or above."""
    return _build_silver_monitor_flow(
        lake, "latency_alerts", latency.alerts_by_minute, period_end("event_ts")
    )


def rolling_health(lake: Lake) -> Flow:
    """Build a flow that reports volume and latency per channel over a one-hour window sliding every five minutes.

    An event is counted as late if its earliest window has closed, but is still included in its open windows.
    """
    return _build_silver_monitor_flow(
        lake,
        "rolling_health",
        latency.rolling_health,
        period_end("event_ts", latency.ROLLING_STEP),
    )


def store_sessions(lake: Lake) -> Flow:
    """Build a flow that emits each store activity session once its inactivity gap has elapsed."""
    return _build_silver_monitor_flow(
        lake,
        "store_sessions",
        stores.activity_sessions,
        shift_timestamp("event_ts", stores.SESSION_GAP),
    )


def reject_rates(lake: Lake) -> Flow:
    """Build a flow that reports the share of Bronze rows quarantined in each closed minute of ingestion time."""
    name, settings = "reject_rates", lake.settings
    deadline = period_end("_ingest_ts")
    bronze = TimedInput(
        bronze_stream(lake),
        "_ingest_ts",
        settings.gold_lateness,
        lake.checkpoint(name),
        deadline,
    )

    def build_stream(max_files: int | None) -> DataFrame:
        return quality.reject_rates_by_minute(
            bronze.stream(max_files), settings.max_clock_lead_sec
        )

    return _build_append_flow(lake, name, build_stream, bronze)


def store_freshness(lake: Lake) -> Flow:
    """Build a flow that upserts the latest event for each store after every batch.

    Totals are held in the state store and only mirrored to the table, so replaying a batch is idempotent.
    """
    name = lake.revised("store_freshness")
    events = silver_stream(lake)
    sink = BatchSink(
        (lake.monitor(name),),
        _Upserter(lake.monitor(name), "store_id"),
        output_mode="update",
    )

    def build_stream(max_files: int | None) -> DataFrame:
        return stores.get_latest_events(events(max_files))

    return Flow(name, build_stream, sink, lake.checkpoint(name), revision=lake.revision)


def feed_pairs(lake: Lake) -> Flow:
    """Build a flow that joins each landed line to its topic records and reports which feed was faster.

    Hot keys are detected on every start and saved with the checkpoint because they determine the state layout.
    A key that has become hot since the last start is time-sliced from the first hour that has no state yet.
    """
    spark = lake.spark
    settings = lake.settings
    name = "feed_pairs"
    if (
        settings.landing_format != LandingFormat.LINE_ARCHIVE
        or not settings.topic_archive_path
    ):
        raise ConfigurationError(
            "pairing the feeds needs landing_format = line_archive and a topic_archive_path"
        )
    line_archive = table_stream(
        spark, lake.landing, schemas.RAW_LINES, "The line archive"
    )
    topic_archive = table_stream(
        spark, settings.topic_archive_path, schemas.TOPIC_RECORDS, "The topic archive"
    )
    with_watermark = partial(
        TimedInput, limit=settings.silver_lateness, checkpoint=lake.checkpoint(name)
    )
    lines = with_watermark(line_archive.where(F.length("line_text") > 0), "arrived_at")
    records = with_watermark(
        topic_archive.where(F.length("msg_value") > 0), "broker_ts"
    )

    def refresh_hot_keys() -> HotTexts:
        path = files.join(lake.checkpoint(name), "_hot_texts.json")
        archives = [
            read_table(spark, feed.folders[0], feed.schema)
            for feed in (line_archive, topic_archive)
        ]
        saved_json = files.read_text(spark, path)
        hot_keys = (
            update_hot_keys(HotTexts(**json.loads(saved_json)), *archives)
            if saved_json
            else find_hot_keys(*archives)
        )
        files.write_text_atomic(spark, path, json.dumps(asdict(hot_keys)))
        return hot_keys

    def build_stream(max_files: int | None) -> DataFrame:
        # Only time differences are reported, so neither side needs converting back from the stream clock.
        lines_df = (
            lines.stream(max_files)
            .drop("arrived_at")
            .withColumnRenamed(STREAM_CLOCK, "arrived_at")
        )
        records_df = (
            records.stream(max_files)
            .drop("broker_ts")
            .withColumnRenamed(STREAM_CLOCK, "broker_ts")
        )
        deduped_df = dedup.deduplicate_by_offset(
            digest_records(records_df), forget=True
        )
        return join_digests(
            digest_lines(lines_df), deduped_df, refresh_hot_keys(), CLOCK_OFFSET
        )

    return _build_append_flow(lake, name, build_stream, lines, records)


MONITORS = {
    monitor.__name__: monitor
    for monitor in (
        latency_alerts,
        rolling_health,
        store_sessions,
        reject_rates,
        store_freshness,
        feed_pairs,
    )
}

# Monitors that restart from scratch with each Silver revision.
OF_SILVER = ("latency_alerts", "rolling_health", "store_sessions", "store_freshness")


def read_monitor_output(lake: Lake, flow: Flow) -> DataFrame:
    """Read a monitor's current output table."""
    path = versions.get_current_path(
        lake.spark, lake.monitor(flow.name)
    ) or lake.monitor(flow.name)
    return read_table(
        lake.spark, path, infer_schema(lake.spark, path) or flow.rows(None).schema
    )


def _build_silver_monitor_flow(
    lake: Lake, kind: str, transform: Callable[[DataFrame], DataFrame], deadline: Column
) -> Flow:
    name = lake.revised(kind)
    events = TimedInput(
        silver_stream(lake),
        "event_ts",
        lake.settings.gold_lateness,
        lake.checkpoint(name),
        deadline,
    )
    flow = _build_append_flow(
        lake, name, lambda max_files: transform(events.stream(max_files)), events
    )
    return replace(flow, revision=lake.revision)


def _build_append_flow(
    lake: Lake, name: str, rows: StreamBuilder, *inputs: TimedInput
) -> Flow:
    return Flow(
        name, rows, FileSink(lake.monitor(name)), lake.checkpoint(name), inputs=inputs
    )


class _Upserter:
    """Upserts each batch into the current version of a table and publishes the result as a new version."""

    def __init__(self, path: str, key: str):
        self._path = path
        self._key = key
        self._written: deque[files.OwnFolder] = deque()

    def __call__(self, updates_df: DataFrame, batch_id: int) -> None:
        spark = updates_df.sparkSession
        merged_df = updates_df
        if current_path := versions.get_current_path(spark, self._path):
            combined_df = updates_df.withColumn("_age", F.lit(0)).union(
                read_table(spark, current_path, updates_df.schema).withColumn(
                    "_age", F.lit(1)
                )
            )
            merged_df = first_per_key(combined_df, [self._key], ["_age"]).drop("_age")
        version = files.OwnFolder(spark, self._path, f"batch-{batch_id:010d}")
        writers.create(merged_df, version.path)
        versions.publish(spark, version.path)
        self._written.append(version)
        if len(self._written) > VERSIONS_KEPT:
            self._written.popleft().discard()
