"""Tests for the on-disk output and idempotency of end-to-end runs, replays, repairs and compaction."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    add_file,
    at,
    bronze_row,
    get_data_file_mtimes,
    event_json,
    create_df,
    write_landing_file,
    metrics_row,
    silver_row,
    values,
)
from tests.compare import assert_same_rows
from tillstream import schemas
from tillstream.config import DedupStrategy
from tillstream.errors import ConfigurationError, UnsafeTargetError, VerificationError
from tillstream.lake import Lake
from tillstream.operators import silver
from tillstream.operators.gold import EVENTS, GOLD_TABLES, METRICS
from tillstream.plans import compaction, rehearsal, repair
from tillstream.plans.dashboard import Dashboard
from tillstream.plans.end_to_end import run_all_layers, run_derived_layers
from tillstream.plans.replay import cold_replay
from tillstream.sources import writers


def write_silver(lake, rows):
    writers.create(
        create_df(lake.spark, rows, schemas.SILVER), lake.silver, "event_date"
    )


def test_rerun_is_noop_and_redelivered_file_only_reaches_bronze(lake):
    lines = [event_json("a"), event_json("b", at(0, 30)), event_json("c", at(5))]
    write_landing_file(lake.landing, "1.json", lines)
    run_all_layers(lake)
    mtimes_before = get_data_file_mtimes(lake.settings.root)
    assert {str(Path(name).parent) for name in mtimes_before} == {
        "bronze",
        "silver/event_date=2025-09-04",
        *(f"gold/{table.name}/window_date=2025-09-04" for table in GOLD_TABLES),
    }
    assert run_all_layers(lake) == []
    write_landing_file(lake.landing, "again.json", lines)
    run_all_layers(lake)
    assert all(
        name.startswith("bronze")
        for name in get_data_file_mtimes(lake.settings.root).keys()
        - mtimes_before.keys()
    )
    assert values(lake.read_gold(METRICS), "window_start", "events_valid_count") == [
        (at(0), 2)
    ]


def test_jobs_handle_dates_outside_python_datetime_range(lake, tmp_path):
    out_of_range_events = [
        event_json("year 0", "0001-01-01T00:00:00+05:30"),
        event_json("year 10000", "9999-12-31T23:59:59-08:00"),
    ]
    write_landing_file(lake.landing, "1.json", [event_json("a"), *out_of_range_events])
    run_all_layers(lake)
    assert lake.read_gold(EVENTS).count() == 2
    assert values(Dashboard(lake).headline(), "window_start") == [at()]
    repair.upsert_gold(lake, lake.read_silver(), [EVENTS])
    assert lake.read_gold(EVENTS).count() == 3
    assert (
        compaction.compact(lake.spark, lake.silver, str(tmp_path / "compacted")).count()
        == 3
    )


@pytest.mark.parametrize(
    "method", [None, DedupStrategy.EVENT_ID, DedupStrategy.CONTENT]
)
def test_replay_recovers_late_events_and_streaming_resumes(lake, method):
    for batch in (
        [bronze_row("a"), bronze_row("a"), bronze_row("b", at(30))],
        [bronze_row("late", qty=2)] * 2,
    ):
        add_file(
            lake.bronze,
            [*batch, bronze_row("retry of b", at(30)), bronze_row(None)],
            schemas.BRONZE,
        )
        if method is None:
            run_derived_layers(lake.with_settings(silver_dedup=DedupStrategy.EVENT_ID))
            assert values(lake.read_gold(EVENTS), "events_count") == [1]
    mtimes_before = get_data_file_mtimes(lake.settings.root)

    cold_replay(lake.with_settings(silver_dedup=method))
    rebuilt_lake = Lake.open(lake.spark, lake.settings)
    add_file(
        lake.bronze, [bronze_row("b", at(30)), bronze_row("c", at(40))], schemas.BRONZE
    )
    run_derived_layers(rebuilt_lake)

    assert mtimes_before.items() <= get_data_file_mtimes(lake.settings.root).items()
    expected = [(at(0), 2), (at(30), 1 if method == DedupStrategy.CONTENT else 2)]
    assert (
        values(rebuilt_lake.read_gold(EVENTS), "window_start", "events_count")
        == expected
    )


@pytest.mark.parametrize(
    "method", [DedupStrategy.EVENT_ID, DedupStrategy.FIRST_DELIVERY]
)
def test_current_events_are_not_late_after_replay_with_max_clock_lead(lake, method):
    event_times = {
        "on the limit": at(seconds=90),
        "just beyond": at(seconds=91),
        "years ahead": at(days=9000),
    }
    batch = [
        bronze_row(event_id, event_ts, _ingest_ts=at())
        for event_id, event_ts in event_times.items()
    ]
    add_file(lake.bronze, [*batch, *batch, bronze_row("undated", None)], schemas.BRONZE)
    rebuilt_lake = cold_replay(
        lake.with_settings(silver_dedup=method, max_clock_lead_sec=90)
    )
    add_file(
        lake.bronze,
        [bronze_row("current", at(1)), bronze_row("closes it", at(9))],
        schemas.BRONZE,
    )
    run_derived_layers(rebuilt_lake)

    assert values(rebuilt_lake.read_gold(EVENTS), "window_start", "events_count") == [
        (at(1), 2)
    ]
    assert (
        values(rebuilt_lake.read_quarantine(), "event_id")
        == ["just beyond"] * 2 + ["undated"] + ["years ahead"] * 2
    )


def test_repairs_enforce_max_clock_lead(lake, tmp_path):
    lake = lake.with_settings(max_clock_lead_sec=90)
    add_file(
        lake.bronze,
        [bronze_row("a"), bronze_row("ahead", at(60), _ingest_ts=at())],
        schemas.BRONZE,
    )
    repair.merge_into_silver(lake, lake.read_bronze())
    repair.backfill_silver(lake, at().date(), at().date())
    assert (
        values(lake.read_silver(), "event_id"),
        values(lake.read_quarantine(), "event_id"),
    ) == (["a"], ["ahead"])
    assert repair.readmit(
        lake.read_quarantine(), lake.read_silver(), str(tmp_path / "sorted")
    ).isEmpty()


def test_replay_is_not_published_when_reconciliation_fails(lake, monkeypatch):
    add_file(lake.bronze, [bronze_row("a"), bronze_row("a")], schemas.BRONZE)
    monkeypatch.setattr(silver, "first_deliveries", silver.valid_rows)
    with pytest.raises(
        VerificationError, match="2 Bronze rows, 2 kept, 0 rejected, 1 duplicates"
    ):
        cold_replay(lake)
    assert Lake.open(lake.spark, lake.settings) == lake


def test_replay_rejects_silver_path_override(lake):
    with pytest.raises(ConfigurationError, match="unset silver_path"):
        cold_replay(lake.with_settings(silver_path=lake.silver))


def test_rehearsal_rejects_non_empty_lake(lake):
    add_file(lake.bronze, [bronze_row()], schemas.BRONZE)
    with pytest.raises(UnsafeTargetError, match="unused lake"):
        rehearsal.rehearse_silver(lake, lake.read_bronze(), at(0))


def test_backfill_overwrites_only_partitions_in_date_range(lake):
    write_silver(
        lake,
        [
            silver_row("before", at(days=-1)),
            silver_row("wrong"),
            silver_row("stale", at(days=1)),
        ],
    )
    unaffected_mtimes = {
        name: mtime
        for name, mtime in get_data_file_mtimes(lake.silver).items()
        if "2025-09-03" in name
    }
    cross_date_duplicates = [
        bronze_row("first came later", at(days=5), _ingest_ts=at()),
        bronze_row("first came later"),
    ]
    add_file(
        lake.bronze,
        [bronze_row("right"), bronze_row("before"), *cross_date_duplicates],
        schemas.BRONZE,
    )
    for _ in range(2):
        repair.backfill_silver(lake, date(2025, 9, 4), date(2025, 9, 5))
        assert values(lake.read_silver(), "event_id", "event_ts") == [
            ("before", at(days=-1)),
            ("right", at()),
        ]
        assert unaffected_mtimes.items() <= get_data_file_mtimes(lake.silver).items()
    with pytest.raises(ConfigurationError, match="after its end"):
        repair.backfill_silver(lake, date(2025, 9, 5), date(2025, 9, 4))


def test_retrying_partial_merge_adds_no_duplicates(lake):
    write_silver(lake, [silver_row("stored", qty=1)])
    rows = [
        bronze_row(None),
        bronze_row("a"),
        bronze_row(None),
        bronze_row("stored", qty=2),
    ]
    rows.append(bronze_row("b", at(days=-90)))
    for batch in (rows[:2], rows, rows):
        repair.merge_into_silver(lake, create_df(lake.spark, batch, schemas.BRONZE))
    assert values(lake.read_silver(), "event_id", "qty") == [
        ("a", 1),
        ("b", 1),
        ("stored", 1),
    ]
    assert values(lake.read_quarantine(), "event_id") == [None, None]


def test_merge_leaves_silver_unchanged_when_rejects_cannot_be_quarantined(
    lake, tmp_path
):
    add_file(lake.bronze, [bronze_row("stored")], schemas.BRONZE)
    run_derived_layers(lake)
    bronze_df = create_df(
        lake.spark, [bronze_row("new"), bronze_row(None)], schemas.BRONZE
    )
    with pytest.raises(UnsafeTargetError, match="set quarantine_path"):
        repair.merge_into_silver(lake, bronze_df)
    assert values(lake.read_silver(), "event_id") == ["stored"]
    repair.merge_into_silver(
        lake.with_settings(quarantine_path=str(tmp_path / "rejects")), bronze_df
    )
    assert values(lake.read_silver(), "event_id") == ["new", "stored"]


def test_upsert_rewrites_only_affected_partitions(lake):
    existing_rows = [metrics_row(at(days=-1)), metrics_row(at(0)), metrics_row(at(1))]
    writers.create(
        create_df(lake.spark, existing_rows, METRICS.schema),
        lake.gold(METRICS),
        "window_date",
    )
    unaffected_mtimes = {
        name: mtime
        for name, mtime in get_data_file_mtimes(lake.gold(METRICS)).items()
        if "2025-09-03" in name
    }
    for _ in range(2):
        repair.upsert_gold(
            lake,
            create_df(
                lake.spark,
                [silver_row("a", at(1)), silver_row("b", at(2))],
                schemas.SILVER,
            ),
        )
        metrics_df = lake.read_gold(METRICS).withColumn(
            "stamped", F.col("computed_at") > at(days=30)
        )
        expected = [
            (at(days=-1), 10, False),
            (at(0), 10, False),
            (at(1), 1, True),
            (at(2), 1, True),
        ]
        assert (
            values(metrics_df, "window_start", "events_valid_count", "stamped")
            == expected
        )
        assert (
            unaffected_mtimes.items()
            <= get_data_file_mtimes(lake.gold(METRICS)).items()
        )
        assert all(
            values(lake.read_gold(table), "window_start") == [at(1), at(2)]
            for table in GOLD_TABLES[:3]
        )


def test_upserted_open_window_is_replaced_when_it_closes(lake):
    add_file(
        lake.bronze,
        [bronze_row("a", at(0)), bronze_row("b", at(5)), bronze_row("c", at(6))],
        schemas.BRONZE,
    )
    run_derived_layers(lake)
    repair.upsert_gold(lake, lake.read_silver())
    add_file(
        lake.bronze,
        [bronze_row("d", at(5, 30)), bronze_row("e", at(8))],
        schemas.BRONZE,
    )
    batches = run_derived_layers(lake)
    assert values(lake.read_gold(EVENTS), "window_start", "events_count") == [
        (at(0), 1),
        (at(5), 2),
        (at(6), 1),
    ]
    assert all(lake.read_gold(table).count() == 3 for table in GOLD_TABLES)
    assert [batch.input_rows for batch in batches if batch.stream == "silver"] == [2]


def test_readmit_splits_quarantine_into_recovered_and_remaining_rows(lake, tmp_path):
    rows = [bronze_row("a", channel=" WEB")] * 2 + [
        bronze_row("b"),
        bronze_row("b", channel="Web"),
    ]
    repair.merge_into_silver(
        lake,
        create_df(
            lake.spark, [*rows, bronze_row("c", channel="Web", qty=0)], schemas.BRONZE
        ),
    )
    recovered_df = repair.readmit(
        lake.read_quarantine(), lake.read_silver(), str(tmp_path / "sorted")
    )
    remaining_df = lake.spark.read.parquet(str(tmp_path / "sorted" / "remaining"))
    assert values(recovered_df, "event_id", "channel", "original_channel") == [
        ("a", "web", " WEB")
    ]
    assert values(remaining_df, "event_id", "channel") == [
        ("a", " WEB"),
        ("b", "Web"),
        ("c", "Web"),
    ]
    repair.merge_into_silver(lake, recovered_df)
    assert values(lake.read_silver(), "event_id") == ["a", "b"]


def test_compaction_excludes_small_file_overhead_when_sizing_output(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    file_bytes = 100_000
    event_date = (
        F.when(F.col("id") == 0, None)
        .when(F.col("id") < 50, date(2025, 9, 3))
        .otherwise(date(2025, 9, 4))
    )
    df = spark.range(0, 20_000, 1, 200).select(
        F.md5(F.col("id").cast("string")).alias("x"), event_date.alias("event_date")
    )
    writers.create(df, source, "event_date")
    mtimes_before = get_data_file_mtimes(source)

    assert_same_rows(
        compaction.compact(
            spark, source, target, target_file_bytes=file_bytes
        ).toArrow(),
        df.toArrow(),
    )
    assert get_data_file_mtimes(source) == mtimes_before
    assert (
        Counter(Path(name).parent.name for name in get_data_file_mtimes(target))[
            "event_date=2025-09-03"
        ]
        == 1
    )
    sizes = [
        path.stat().st_size
        for path in Path(target, "event_date=2025-09-04").glob("*.parquet")
    ]
    assert len(sizes) > 3 and all(
        0.9 * file_bytes < size < 1.4 * file_bytes for size in sizes
    )


def test_compaction_detects_missing_rows(lake, tmp_path, monkeypatch):
    write_silver(lake, [silver_row("a"), silver_row("b")])
    monkeypatch.setattr(compaction, "_one_task_per_file", lambda df, *_: df.limit(1))
    with pytest.raises(VerificationError, match="2025-09-04"):
        compaction.compact(lake.spark, lake.silver, str(tmp_path / "target"))
