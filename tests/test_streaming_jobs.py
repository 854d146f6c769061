"""Tests for the Bronze, Silver and Gold jobs across micro-batches, restarts and failures."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    EPOCH,
    add_file,
    at,
    bronze_row,
    get_data_file_mtimes,
    event_json,
    delete_last_commit,
    create_df,
    write_landing_file,
    record_row,
    silver_row,
    values,
)
from tests.compare import assert_same_rows
from tillstream import schemas
from tillstream.config import DedupStrategy
from tillstream.errors import ConfigurationError, MissingInputError, SchemaMismatchError
from tillstream.operators.gold import BUCKETS, EVENTS, GOLD_TABLES
from tillstream.sources import feeds, writers
from tillstream.sources.evolution import read_with_merged_schema
from tillstream.sources.tables import read_date_range
from tillstream.streaming import bronze, dedup, gold, silver
from tillstream.streaming.flows import run_flows


def run_silver(lake, rows):
    add_file(lake.bronze, rows, schemas.BRONZE)
    return [
        batch
        for batch in run_flows(lake, silver.flows(lake))
        if batch.stream == "silver"
    ]


def run_gold(lake, rows, tables=GOLD_TABLES):
    add_file(lake.silver, rows, schemas.SILVER)
    return run_flows(lake, [gold.flow(lake, tables)])


def list_partitions(table_path):
    return {Path(name).parent.name for name in get_data_file_mtimes(table_path)}


def test_bronze_ingests_each_file_exactly_once_with_lineage(lake):
    start_ts = datetime.now(UTC).replace(microsecond=0)
    write_landing_file(lake.landing, "1.json", [event_json("a"), "", event_json("a")])
    run_flows(lake, [bronze.from_files(lake)])
    delete_last_commit(lake.bronze_checkpoint)
    write_landing_file(lake.landing, "2.json", [event_json("b")])
    run_flows(lake, [bronze.from_files(lake)])
    run_flows(lake, [bronze.from_files(lake)])

    rows = values(lake.read_bronze(), "event_id", "_source_file", "_ingest_ts")
    assert [(event_id, Path(file).name) for event_id, file, _ in rows] == [
        ("a", "1.json")
    ] * 2 + [("b", "2.json")]
    assert all(start_ts <= ingest_ts <= datetime.now(UTC) for *_, ingest_ts in rows)


def test_bronze_readers_see_only_committed_files(lake):
    write_landing_file(lake.landing, "1.json", [event_json("committed")])
    run_flows(lake, [bronze.from_files(lake)])
    run_silver(lake, [bronze_row("uncommitted")])
    assert (
        values(lake.read_bronze(), "event_id")
        == values(lake.read_silver(), "event_id")
        == ["committed"]
    )


def test_date_range_read_of_streamed_silver_sees_only_committed_files(lake):
    run_silver(lake, [bronze_row("committed"), bronze_row("next day", at(days=1))])
    add_file(
        Path(lake.silver, "event_date=2025-09-04"),
        [silver_row("uncommitted")],
        schemas.SILVER,
    )
    assert values(
        read_date_range(lake.spark, lake.silver, schemas.SILVER, at().date()),
        "event_id",
    ) == ["committed"]


def test_bronze_schema_evolves_after_restart(lake):
    for name, job in {
        "before": lake,
        "after": lake.with_settings(extended_fields=True),
    }.items():
        write_landing_file(lake.landing, name, [event_json(name, currency="EUR")])
        run_flows(job, [bronze.from_files(job)])
    bronze_df = read_with_merged_schema(lake.spark, lake.bronze)
    assert values(bronze_df, "event_id", "currency") == [
        ("after", "EUR"),
        ("before", None),
    ]


def test_offset_redelivered_after_restart_is_ingested_once(lake, tmp_path):
    lake = lake.with_settings(topic_archive_path=str(tmp_path / "topic"))
    first = record_row(1, event_json("a").encode())
    for records in (
        [first],
        [first, record_row(1, event_json("b").encode(), at(days=-9), partition_no=1)],
    ):
        add_file(lake.settings.topic_archive_path, records, schemas.TOPIC_RECORDS)
        run_flows(lake, [bronze.from_topic(lake)])
    run_flows(lake, silver.flows(lake))
    lineage = values(lake.read_bronze(), "event_id", "_source_file")
    assert lineage == [("a", "topic://orders/0"), ("b", "topic://orders/1")]
    assert values(lake.read_silver(), "event_id") == ["a", "b"]


def test_kafka_options_use_earliest_offsets_and_configured_rate_limit(lake):
    settings = lake.with_settings(
        broker_servers="broker.invalid:9092", max_records_per_trigger=500
    ).settings
    assert feeds.kafka_options(settings) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_jobs_fail_fast_on_missing_or_invalid_input(lake):
    with pytest.raises(MissingInputError, match="landing folder is missing"):
        run_flows(lake, [bronze.from_files(lake)])
    with pytest.raises(ConfigurationError, match="broker_servers"):
        run_flows(lake, [bronze.from_topic(lake)])
    with pytest.raises(MissingInputError, match="Bronze is missing"):
        silver.flows(lake)
    with pytest.raises(MissingInputError, match="Silver is missing"):
        gold.flow(lake)
    add_file(lake.bronze, [bronze_row()], schemas.EVENT)
    with pytest.raises(SchemaMismatchError, match="_ingest_ts is absent"):
        silver.flows(lake)


@pytest.mark.parametrize(
    ("method", "later_ids", "late_rows", "remembered"),
    [
        (DedupStrategy.EVENT_ID, ["in time", "retry"], 1, 5),
        (DedupStrategy.RECENT_EVENT_ID, ["in time", "old", "retry"], 1, 4),
        (DedupStrategy.CONTENT, ["in time", "newest", "old"], 1, 4),
        (DedupStrategy.FIRST_DELIVERY, ["in time", "late", "retry"], 0, 0),
    ],
)
def test_dedup_strategy_output_and_state_after_backlog(
    lake, method, later_ids, late_rows, remembered
):
    backlog = [
        bronze_row("reset clock", EPOCH),
        bronze_row("old", at(0)),
        bronze_row("newest", at(60)),
    ]
    run_silver(lake.with_settings(silver_dedup=method), backlog)
    new_rows = [
        bronze_row("late", at(50)),
        bronze_row("in time", at(50, 1)),
        bronze_row("old", at(55)),
        bronze_row("newest", at(56)),
        bronze_row("retry", at(60)),
        bronze_row("late reject", at(-500), qty=0),
    ]
    batches = run_silver(lake, new_rows)
    assert values(lake.read_silver(), "event_id") == sorted(
        ["reset clock", "old", "newest", *later_ids]
    )
    assert values(lake.read_quarantine(), "event_id") == ["late reject"]
    assert (sum(batch.late_rows for batch in batches), batches[-1].state_rows) == (
        late_rows,
        remembered,
    )
    assert list_partitions(lake.silver) == {
        "event_date=1970-01-01",
        "event_date=2025-09-04",
    }
    assert list_partitions(lake.quarantine) == {"ingest_date=2025-09-04"}


def test_logs_future_watermark_caused_by_clock_skew(lake, caplog):
    now = datetime.now(UTC)
    run_silver(lake, [bronze_row("a minute ahead", now + timedelta(minutes=1))])
    assert "fast clock" not in caplog.text
    run_silver(lake, [bronze_row("a day ahead", now + timedelta(days=1))])
    assert "silver drops current events as late" in caplog.text


def test_first_delivery_dedup_is_idempotent_on_batch_retry(lake):
    run_silver(
        lake.with_settings(silver_dedup=DedupStrategy.FIRST_DELIVERY),
        [bronze_row("a"), bronze_row(None)],
    )
    for stream in ("silver", "quarantine"):
        delete_last_commit(lake.checkpoint(stream))
    run_silver(lake, [bronze_row("b")])
    assert (values(lake.read_silver(), "event_id"), lake.read_quarantine().count()) == (
        ["a", "b"],
        1,
    )


def test_pre_deduplicate_keeps_first_and_latest_row_per_key_across_group_sizes(spark):
    seconds_by_key = {
        str(count): [5, *range(count - 1)] for count in (1, 2, 16, 17, 600)
    }
    rows = [
        bronze_row(key, at(seconds=sec))
        for key, secs in seconds_by_key.items()
        for sec in secs
    ]
    deduped_df = dedup.pre_deduplicate(
        create_df(spark, rows, schemas.BRONZE).coalesce(1), ["event_id"], "event_ts"
    )
    expected = {
        (key, at(seconds=sec))
        for key, secs in seconds_by_key.items()
        for sec in (secs[0], max(secs))
    }
    assert values(deduped_df, "event_id", "event_ts") == sorted(expected)


def test_late_row_count_includes_all_rows_sharing_an_id_or_window(lake, tmp_path):
    gold_lake = lake.with_settings(silver_path=str(tmp_path / "other silver"))
    run_silver(lake, [bronze_row("backlog", at(60))])
    run_gold(gold_lake, [silver_row("backlog", at(60))], [EVENTS])
    for copies in (16, 17, 10_000):
        batches = run_silver(
            lake,
            [bronze_row("late")] * copies
            + [bronze_row("late", at(55)), bronze_row(qty=0)],
        )
        assert sum(batch.late_rows for batch in batches) == copies
    batches = run_gold(
        gold_lake,
        [silver_row("late", at(57, 59))] * 1330 + [silver_row("in time", at(58))],
        [EVENTS],
    )
    assert sum(batch.late_rows for batch in batches) == 1330


def test_later_invalid_duplicates_of_hot_key_do_not_replace_valid_rows(lake):
    run_silver(
        lake,
        [bronze_row("hot")] * 100
        + [bronze_row("hot", at(1), price=float("nan"))] * 100,
    )
    assert values(lake.read_silver(), "event_id", "price") == [("hot", 5.0)]


def test_gold_emits_window_exactly_once_after_two_minute_watermark_delay(lake):
    def run_and_get_counts(*timestamps):
        run_gold(lake, [silver_row(str(ts), ts) for ts in timestamps], [EVENTS])
        return values(lake.read_gold(EVENTS), "window_start", "events_count")

    assert run_and_get_counts(at(0), at(0, 59.999), at(1), at(2, 59.999)) == []
    assert run_and_get_counts(at(0, 30), at(3)) == [(at(0), 3)]
    assert run_and_get_counts(at(0, 40), at(1, 30), at(4)) == [(at(0), 3), (at(1), 2)]


def test_gold_drops_no_rows_when_silver_batch_exceeds_max_files_per_trigger(lake):
    silver_job = lake.with_settings(state_partitions=4)
    gold_job = lake.with_settings(state_partitions=1, max_files_per_trigger=1)
    events = [bronze_row(str(i), at(i // 8)) for i in range(80)]
    for rows in ([bronze_row("backlog", at(-5))], events):
        run_silver(silver_job, rows)
        run_flows(gold_job, [gold.flow(gold_job, [EVENTS])])
    assert values(lake.read_gold(EVENTS), "events_count") == [1] + [8] * 7


def test_gold_tables_recover_from_partial_write(lake, monkeypatch):
    def failing_append(df, path, partition_col, original_append=writers.append):
        if path != lake.gold(BUCKETS):
            return original_append(df, path, partition_col)
        original_append(df.where("delay_bucket = 'lt_5s'"), path, partition_col)
        raise OSError("made-up crash")

    events = [
        silver_row(str(i), at(i // 4, days=i % 2), delay=i * 7) for i in range(24)
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(writers, "append", failing_append)
        run_gold(lake, [*events, silver_row("closes all", at(days=2))])
    assert get_data_file_mtimes(lake.gold(EVENTS)) and all(
        lake.read_gold(table).isEmpty() for table in GOLD_TABLES
    )
    run_flows(lake, [gold.flow(lake)])

    for table in GOLD_TABLES:
        expected_df = table.from_events(create_df(lake.spark, events, schemas.SILVER))
        assert_same_rows(
            lake.read_gold(table).drop("computed_at").toArrow(),
            expected_df.drop("computed_at").toArrow(),
        )
