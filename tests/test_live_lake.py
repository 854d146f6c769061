"""Test a lake's streaming jobs with large commits, repairs, replays and ingestion source migration."""

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from tests.builders import (
    EPOCH,
    SECOND,
    add_file,
    at,
    bronze_row,
    get_data_file_mtimes,
    event_json,
    write_landing_file,
    line_rows,
    record_row,
    silver_row,
    values,
    write_file,
)
from tests.compare import assert_same_rows, run_sql
from tests.test_flows import wait_until
from tillstream import schemas
from tillstream.config import DedupStrategy, Feeds
from tillstream.errors import UnsafeTargetError
from tillstream.operators import stores
from tillstream.operators.bronze import feed
from tillstream.operators.gold import EVENTS, GOLD_TABLES
from tillstream.plans import rehearsal, repair
from tillstream.plans.dashboard import Dashboard
from tillstream.plans.end_to_end import run_all_layers
from tillstream.plans.replay import cold_replay, compare_gold
from tillstream.plans.saved_sql import run_saved_sql
from tillstream.queries import monitoring, get_reference_sql
from tillstream.sources import revisions
from tillstream.streaming import bronze, gold, monitors, silver
from tillstream.streaming.flows import RunningFlows, run_flows


def run_live_jobs(lake, *rows):
    """Run Silver, then Gold and the freshness monitor, with default settings. Return Silver's late row count."""
    if rows:
        add_file(lake.bronze, list(rows), schemas.BRONZE)
    batches = run_flows(lake, silver.flows(lake))
    run_flows(lake, [gold.flow(lake), monitors.store_freshness(lake)])
    return sum(batch.late_rows for batch in batches)


def assert_matches_batch_recompute(lake, closed_before):
    events_df = lake.read_silver()
    for table in GOLD_TABLES:
        expected_df = table.from_events(
            events_df.where(events_df.event_ts < closed_before)
        )
        assert_same_rows(
            lake.read_gold(table).drop("computed_at").toArrow(),
            expected_df.drop("computed_at").toArrow(),
        )
    freshness_df = monitors.read_monitor_output(lake, monitors.store_freshness(lake))
    assert_same_rows(
        freshness_df.toArrow(), stores.get_latest_events(events_df).toArrow()
    )


def test_large_out_of_order_commit_reaches_all_consumers_without_data_loss(
    lake, tmp_path
):
    external_silver_lake = lake.with_settings(
        silver_path=str(tmp_path / "foreign silver")
    )
    silver_monitors = (
        monitors.latency_alerts,
        monitors.rolling_health,
        monitors.store_sessions,
    )

    def write_and_process(*timestamps_per_file):
        for timestamps in timestamps_per_file:
            add_file(
                lake.bronze,
                [bronze_row(str(ts), ts) for ts in timestamps],
                schemas.BRONZE,
            )
            add_file(
                external_silver_lake.silver,
                [silver_row(str(ts), ts, 999) for ts in timestamps],
                schemas.SILVER,
            )
        downstream_flows = [
            gold.flow(external_silver_lake, [EVENTS]),
            *(monitor(external_silver_lake) for monitor in silver_monitors),
        ]
        return run_flows(
            lake,
            [silver.flows(lake)[0], monitors.reject_rates(lake), *downstream_flows],
        )

    def sum_column(df, column):
        return sum(values(df, column))

    write_and_process([at(-1)])
    batches = write_and_process(
        [at(200)],
        *(
            [at(seconds=second) for second in range(file_index, 3600, 100)]
            for file_index in range(100)
        ),
    )
    assert 0 < max(batch.input_rows for batch in batches) <= 30 * 36 and not any(
        batch.late_rows for batch in batches
    )
    assert lake.read_silver().count() == 3602
    assert sum_column(external_silver_lake.read_gold(EVENTS), "events_count") == 3601
    assert (
        sum_column(
            monitors.read_monitor_output(lake, monitors.reject_rates(lake)), "row_count"
        )
        == 3601
    )
    event_counts = [
        sum_column(
            monitors.read_monitor_output(lake, monitor(external_silver_lake)),
            "events_count",
        )
        for monitor in silver_monitors
    ]
    assert event_counts == [3601, 12 * 3601, 3601]


def test_running_job_finalizes_windows_after_catch_up_even_if_last_batch_is_full(lake):
    lake = lake.with_settings(max_files_per_trigger=1)
    add_file(lake.silver, [silver_row("backlog", at(-9))], schemas.SILVER)
    run_flows(lake, [gold.flow(lake, [EVENTS])])
    for minute in range(50, -1, -5):
        add_file(lake.silver, [silver_row(str(minute), at(minute))], schemas.SILVER)
    with RunningFlows(lake, [gold.flow(lake, [EVENTS])], "0 seconds") as running_flows:
        assert sum(batch.input_rows for batch in running_flows.catch_up()) == 11
        assert values(lake.read_gold(EVENTS), "window_start") == [
            at(-9),
            *map(at, range(0, 50, 5)),
        ]
        add_file(lake.silver, [silver_row("late", at(46))], schemas.SILVER)
        assert sum(batch.late_rows for batch in running_flows.catch_up()) == 1


def test_burst_split_into_micro_batches_reaches_gold_without_data_loss(lake):
    lake = lake.with_settings(max_files_per_trigger=2, state_partitions=1)
    write_landing_file(lake.landing, "backlog.json", [event_json("backlog", at(-9))])
    flow_builders = [
        bronze.flows,
        lambda lake: silver.flows(lake)[:1],
        lambda lake: [gold.flow(lake, [EVENTS])],
    ]
    for build_flows in flow_builders:
        run_flows(lake, build_flows(lake))
    for file_index in range(8):
        minutes = [*range(file_index, 64, 8), 99]
        write_landing_file(
            lake.landing,
            f"{file_index}.json",
            [event_json(str(minute), at(minute)) for minute in minutes],
        )

    stop_event = threading.Event()
    with ThreadPoolExecutor(len(flow_builders)) as pool:
        triggers = ["4 seconds", "0 seconds", "0 seconds"]
        futures = [
            pool.submit(run_flows, lake, build_flows(lake), trigger, stop_event)
            for build_flows, trigger in zip(flow_builders, triggers)
        ]
        try:
            wait_until(lambda: lake.read_gold(EVENTS).count(), futures)
        finally:
            stop_event.set()
    assert values(lake.read_gold(EVENTS), "window_start") == [
        at(-9),
        *map(at, range(64)),
    ]


@pytest.mark.parametrize(
    "query",
    [
        monitoring.rolling_health_stream,
        monitoring.store_activity_sessions_stream,
        monitoring.feed_match_stream,
    ],
)
def test_streaming_queries_preserve_pre_epoch_timestamps(spark, tmp_path, query):
    timestamps = [
        datetime(1901, 12, 13, tzinfo=UTC),
        EPOCH - 2700 * SECOND,
        EPOCH - SECOND,
        EPOCH,
        at(),
    ]
    lines = [row for ts in timestamps for row in line_rows(["same"], str(ts), ts)]
    records = [record_row(offset, b"same", ts) for offset, ts in enumerate(timestamps)]
    events = [silver_row(str(ts), ts) for ts in timestamps]
    write_file(tmp_path / "silver_events.parquet", events, schemas.SILVER_CORE)
    write_file(tmp_path / "raw_lines.parquet", lines, schemas.RAW_LINES)
    write_file(tmp_path / "topic_records.parquet", records, schemas.TOPIC_RECORDS)
    expected = run_sql(str(tmp_path), get_reference_sql(query))
    assert expected.num_rows > 2
    assert_same_rows(query(spark, str(tmp_path)).toArrow(), expected)


def test_uncommitted_gold_batch_is_invisible_to_readers_even_in_new_partition(lake):
    add_file(lake.silver, [silver_row("a"), silver_row("b", at(5))], schemas.SILVER)
    run_flows(lake, [gold.flow(lake)])
    add_file(
        lake.silver,
        [silver_row("c", at(days=1)), silver_row("d", at(5, days=1))],
        schemas.SILVER,
    )
    rehearsal.simulate_gold_crash(lake)
    assert all(
        len(get_data_file_mtimes(lake.gold(table))) == 3 for table in GOLD_TABLES
    )
    for df in (
        *map(lake.read_gold, GOLD_TABLES),
        Dashboard(lake).headline(),
        run_saved_sql(lake, "health_report"),
    ):
        assert values(df, "window_start") == [at()]
    run_flows(lake, [gold.flow(lake)])
    assert all(
        values(lake.read_gold(table), "window_start") == [at(), at(5), at(days=1)]
        for table in GOLD_TABLES
    )


def test_gold_and_monitor_match_batch_recompute_after_repairs_and_restart(lake):
    run_live_jobs(
        lake,
        bronze_row("a"),
        bronze_row("yesterday", at(days=-1)),
        bronze_row("open", at(60)),
    )
    assert (
        run_live_jobs(
            lake,
            bronze_row("late", at(1, days=-1)),
            bronze_row("misspelt", at(59), channel="WEB"),
        )
        == 1
    )
    repair.readmit_into_silver(lake)
    add_file(
        lake.bronze,
        [bronze_row("pending", at(60, 30)), bronze_row("misspelt", at(58), qty=9)],
        schemas.BRONZE,
    )
    mtimes_before = get_data_file_mtimes(lake.bronze), get_data_file_mtimes(lake.silver)
    for _ in range(2):
        with repair.SilverRepair(lake) as silver_repair:
            silver_repair.backfill(at().date(), at().date())
            silver_repair.merge(lake.read_bronze())
    assert (
        get_data_file_mtimes(lake.bronze),
        get_data_file_mtimes(lake.silver),
    ) == mtimes_before
    assert_matches_batch_recompute(lake, closed_before=at(58))

    assert (
        run_live_jobs(
            lake,
            bronze_row("late", at(61)),
            bronze_row("new", at(70)),
            bronze_row("too late"),
        )
        == 1
    )
    expected_ids = ["a", "late", "misspelt", "new", "open", "pending", "yesterday"]
    assert values(lake.read_silver(), "event_id", "qty") == [
        (event_id, 1) for event_id in expected_ids
    ]
    assert_matches_batch_recompute(lake, closed_before=at(68))


def test_failed_repair_is_not_visible_and_stale_flows_are_rejected(lake, monkeypatch):
    def fail_publish(*args):
        raise OSError("made-up crash")

    run_live_jobs(lake, bronze_row("a"), bronze_row("b", at(30)))
    add_file(lake.bronze, [bronze_row("late", at(1))], schemas.BRONZE)
    stale_flows = silver.flows(lake)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(revisions, "publish", fail_publish)
        repair.backfill_silver(lake, at().date(), at().date())
    assert (values(lake.read_silver(), "event_id"), lake.read_gold(EVENTS).count()) == (
        ["a", "b"],
        1,
    )
    repair.merge_into_silver(lake, lake.read_bronze())
    assert (values(lake.read_silver(), "event_id"), lake.read_gold(EVENTS).count()) == (
        ["a", "b", "late"],
        2,
    )
    with pytest.raises(UnsafeTargetError, match="was repaired"):
        run_flows(lake, stale_flows)


def test_replay_preserves_first_deliveries_and_readmitted_rows_and_resumes_with_original_dedup_strategy(
    lake,
):
    duplicate_rows = [bronze_row("a", qty=qty, _ingest_ts=at(qty)) for qty in (3, 1, 2)]
    other_rows = [
        bronze_row("b", at(1)),
        bronze_row("x", at(2), channel="Web"),
        bronze_row("c", at(30)),
    ]
    run_live_jobs(lake, *duplicate_rows, *other_rows)
    repair.readmit_into_silver(lake)
    assert (
        run_live_jobs(lake, bronze_row("late", at(1)), bronze_row("x", at(29), qty=9))
        == 1
    )

    rebuilt_lake = cold_replay(lake)
    comparison_df = compare_gold(lake, rebuilt_lake).where(
        f"table_name = '{EVENTS.name}'"
    )
    assert values(comparison_df, "same", "changed", "only_stored", "only_rebuilt") == [
        (2, 1, 0, 0)
    ]
    assert (
        silver.resolve_dedup_method(rebuilt_lake, DedupStrategy.FIRST_DELIVERY)
        == DedupStrategy.EVENT_ID
    )
    assert (
        run_live_jobs(
            rebuilt_lake,
            bronze_row("too late"),
            *(bronze_row(event_id, at(31), qty=9) for event_id in "ax"),
        )
        == 1
    )
    assert values(rebuilt_lake.read_silver(), "event_id", "qty") == [
        (event_id, 1) for event_id in ("a", "b", "c", "late", "x")
    ]


def test_switching_from_file_to_topic_source_requires_no_rebuild(lake, tmp_path):
    lake = lake.with_settings(topic_archive_path=str(tmp_path / "topic"))
    for step, ingest_source in enumerate((Feeds.FILES, Feeds.BOTH, Feeds.TOPIC)):
        write_landing_file(
            lake.landing, f"{step}.json", [event_json(f"landed {step}", at(5 * step))]
        )
        messages = [event_json(f"sent {step}", at(5 * step)), event_json("landed 0")]
        records = [
            record_row(2 * step + index, message.encode())
            for index, message in enumerate(messages)
        ]
        add_file(
            lake.settings.topic_archive_path,
            records if step else [],
            schemas.TOPIC_RECORDS,
        )
        run_all_layers(lake.with_settings(feeds=ingest_source))
    assert run_all_layers(lake.with_settings(feeds=Feeds.TOPIC)) == []
    expected = [
        ("landed 0", "files"),
        ("landed 1", "files"),
        ("sent 1", "topic"),
        ("sent 2", "topic"),
    ]
    assert (
        values(lake.read_silver().withColumn("feed", feed()), "event_id", "feed")
        == expected
    )
    assert values(lake.read_gold(EVENTS), "window_start", "events_count") == [
        (at(0), 1),
        (at(5), 2),
    ]
