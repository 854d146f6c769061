"""Test streaming query startup, checkpoint and sink validation, and shutdown."""

import shutil
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    add_file,
    at,
    bronze_row,
    event_json,
    write_landing_file,
    values,
)
from tillstream import schemas
from tillstream.errors import UnsafeTargetError
from tillstream.operators.gold import METRICS
from tillstream.sources import writers
from tillstream.streaming import bronze, gold, silver
from tillstream.streaming.flows import STREAM_OPTIONS, BatchSink, run_flows
from tillstream.streaming.progress import read_progress


def ingest(lake, *event_ids):
    for event_id in event_ids:
        write_landing_file(lake.landing, event_id, [event_json(event_id)])
    return run_flows(lake, [bronze.from_files(lake)])


def wait_until(condition, futures, seconds=180):
    deadline = time.monotonic() + seconds
    while not condition():
        assert not any(future.done() for future in futures), [
            future.result() for future in futures if future.done()
        ]
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_max_files_per_trigger_applies_only_after_initial_backlog(lake):
    lake = lake.with_settings(max_files_per_trigger=2)
    ingest(lake, *"abcde")
    ingest(lake, *"fghij")
    progress_df = read_progress(lake.spark, lake.progress)
    assert values(progress_df, "batch_id", "input_rows") == [
        (0, 5),
        (1, 2),
        (2, 2),
        (3, 1),
    ]
    assert all(
        lake.spark.conf.get(key, None) is None
        for key in STREAM_OPTIONS
        if "streaming" in key
    )


def test_rejects_mismatched_output_and_checkpoint(lake, tmp_path):
    other_lake = lake.with_settings(
        root=str(tmp_path / "other"), landing_path=lake.landing
    )
    ingest(lake, "a")
    ingest(other_lake)
    with pytest.raises(UnsafeTargetError, match="has no checkpoint"):
        ingest(lake.with_settings(checkpoint_path=str(tmp_path / "new checkpoint")))
    with pytest.raises(UnsafeTargetError, match="has no output"):
        ingest(lake.with_settings(bronze_path=str(tmp_path / "new output")))
    with pytest.raises(UnsafeTargetError, match="has no output"):
        ingest(lake.with_settings(bronze_path=other_lake.bronze))
    ingest(lake, "b")
    assert values(lake.read_bronze(), "event_id") == ["a", "b"]


def test_rejects_checkpoint_from_different_dedup_strategy(lake):
    ingest(lake, "a")
    run_flows(lake, silver.flows(lake))
    with pytest.raises(UnsafeTargetError, match="kind event_id, not content"):
        run_flows(lake, silver.flows(lake.with_settings(silver_dedup="content")))


def test_rejects_stale_checkpoint_from_backup(lake, tmp_path):
    ingest(lake, "a")
    shutil.copytree(lake.bronze_checkpoint, tmp_path / "backup" / "bronze")
    ingest(lake, "b")
    with pytest.raises(UnsafeTargetError, match="is at batch 1"):
        ingest(lake.with_settings(checkpoint_path=str(tmp_path / "backup")), "c")


def test_bronze_table_created_by_plain_spark_resumes_from_original_checkpoint(
    lake, tmp_path
):
    write_landing_file(lake.landing, "a", [event_json("a")])
    events_df = lake.spark.readStream.schema(schemas.EVENT).json(lake.landing)
    stream_writer = events_df.selectExpr(
        "*", "now() AS _ingest_ts", "'elsewhere' AS _source_file"
    ).writeStream
    stream_writer.trigger(availableNow=True).start(
        lake.bronze, checkpointLocation=lake.bronze_checkpoint
    ).awaitTermination()
    with pytest.raises(UnsafeTargetError, match="has no checkpoint"):
        ingest(lake.with_settings(checkpoint_path=str(tmp_path / "new checkpoint")))
    with pytest.raises(UnsafeTargetError):
        ingest(lake.with_settings(bronze_path=str(tmp_path / "new output")))
    ingest(lake, "b")
    assert values(lake.read_bronze(), "event_id", "event_ts") == [
        ("a", at()),
        ("b", at()),
    ]


def test_rejects_batch_write_to_streaming_file_sink(lake):
    ingest(lake, "a")
    with pytest.raises(UnsafeTargetError, match="streaming file sink"):
        writers.append(lake.read_bronze(), lake.bronze)


def test_sink_failure_stops_all_queries(lake):
    def fail_after_first_batch(batch_df, batch_id):
        if batch_id:
            raise OSError("made-up failure")
        add_file(lake.bronze, [bronze_row("b")], schemas.BRONZE)

    add_file(lake.bronze, [bronze_row("a")], schemas.BRONZE)
    events_flow, quarantine_flow = silver.flows(lake)
    failing_flow = replace(
        quarantine_flow, sink=BatchSink((lake.quarantine,), fail_after_first_batch)
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_flows(lake, [events_flow, failing_flow], "1 second")
    assert lake.spark.streams.active == []


def test_all_layers_start_empty_and_run_concurrently(lake):
    Path(lake.landing).mkdir(parents=True)
    stop_event, futures = threading.Event(), []
    with ThreadPoolExecutor(3) as pool:
        try:
            futures.append(
                pool.submit(
                    run_flows, lake, [bronze.from_files(lake)], "1 second", stop_event
                )
            )
            wait_until(Path(lake.bronze).exists, futures)
            futures.append(
                pool.submit(run_flows, lake, silver.flows(lake), "1 second", stop_event)
            )
            wait_until(Path(lake.silver).exists, futures)
            futures.append(
                pool.submit(run_flows, lake, [gold.flow(lake)], "1 second", stop_event)
            )
            wait_until(Path(lake.gold(METRICS)).exists, futures)

            write_landing_file(
                lake.landing,
                "1.json",
                [event_json("a"), event_json("a"), event_json("b", at(5))],
            )
            wait_until(lambda: lake.read_gold(METRICS).count() == 1, futures)
            write_landing_file(
                lake.landing,
                "2.json",
                [event_json("c", at(5, 30)), event_json("d", at(10))],
            )
            wait_until(lambda: lake.read_gold(METRICS).count() == 2, futures)
        finally:
            stop_event.set()
    assert all(future.result() for future in futures)
    assert values(lake.read_gold(METRICS), "window_start", "events_valid_count") == [
        (at(0), 1),
        (at(5), 2),
    ]
    assert lake.spark.streams.active == []
