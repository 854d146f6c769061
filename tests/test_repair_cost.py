"""Tests for the shuffle and write cost of repairs and their impact on later Silver batches. All data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from tests.builders import add_file, at, bronze_row, get_physical_plan, values
from tillstream import schemas
from tillstream.operators import silver, skew
from tillstream.plans import compaction, repair
from tillstream.session import temporary_options
from tillstream.sources import writers
from tillstream.streaming import silver as silver_job
from tillstream.streaming.flows import run_flows


@pytest.fixture
def live_lake(lake):
    """Return a lake with one event written by the Silver job and two unprocessed Bronze events."""
    add_file(lake.bronze, [bronze_row("stored")], schemas.BRONZE)
    run_flows(lake, silver_job.flows(lake))
    add_file(
        lake.bronze,
        [bronze_row("today", at(1)), bronze_row("yesterday", at(days=-1))],
        schemas.BRONZE,
    )
    return lake


def get_compression_codecs(directory):
    footers = map(pq.read_metadata, Path(directory).rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.mark.parametrize(
    ("filter_words", "most_shuffled"), [(skew.BLOOM_FILTER_WORDS, 101), (1, 1001)]
)
def test_high_overlap_merge_shuffles_full_rows_only_for_new_events(
    lake, monkeypatch, filter_words, most_shuffled
):
    shuffled_counts = []

    def spy_first_per_key(df, *args):
        shuffled_counts.append(df.count())
        return skew.first_per_key(df, *args)

    monkeypatch.setattr(silver, "first_per_key", spy_first_per_key)
    monkeypatch.setattr(
        silver,
        "key_filter",
        lambda keys_df, key: skew.key_filter(keys_df, key, filter_words),
    )
    extra_rows = [
        bronze_row("0", qty=2, _ingest_ts=at()),
        bronze_row("1", qty=0, _ingest_ts=at()),
        bronze_row(None),
    ]
    add_file(
        lake.bronze,
        [*(bronze_row(str(i)) for i in range(1000)), *extra_rows],
        schemas.BRONZE,
    )
    existing_ids = [None, "100", *map(str, range(100, 1010))]
    existing_df = lake.spark.createDataFrame(
        [(event_id,) for event_id in existing_ids], "event_id string"
    )
    expected = sorted((str(i), 1 if i else 2) for i in range(100))
    assert (
        values(silver.new_events(lake.read_bronze(), existing_df), "event_id", "qty")
        == expected
    )
    assert 101 <= sum(shuffled_counts) <= most_shuffled


@pytest.mark.parametrize(
    ("own", "others", "expected"),
    [
        ((0, 1000), (0, 800), True),
        ((0, 1000), (900, 1900), False),
        ((0, 100), (0, 1000), False),
        ((0, 1000), (0, 0), False),
        ((0, 0), (0, 0), False),
    ],
)
def test_share_most_keys_requires_over_half_of_all_keys_in_both_tables(
    spark, own, others, expected
):
    assert (
        skew.share_most_keys(spark.range(*own), spark.range(*others), "id") == expected
    )


def test_new_rows_are_rebalanced_only_when_spanning_many_dates(live_lake, monkeypatch):
    rebalance_flags = []
    original_with_additions = repair.with_additions

    def spy_with_additions(lake, df, *args):
        rebalance_flags.append("REBALANCE" in get_physical_plan(df))
        return original_with_additions(lake, df, *args)

    monkeypatch.setattr(repair, "with_additions", spy_with_additions)
    with repair.SilverRepair(live_lake) as silver_repair:
        silver_repair.backfill(at().date(), at().date())
        silver_repair.merge(live_lake.read_bronze())
        silver_repair.backfill(at(days=-silver.DATES_PER_TASK).date(), at().date())
    assert rebalance_flags == [False, False, True]
    assert values(live_lake.read_silver(), "event_id") == [
        "stored",
        "today",
        "yesterday",
    ]


def test_batches_after_repair_do_not_reshuffle_cached_lookup(
    live_lake, monkeypatch, capsys
):
    original_stop = StreamingQuery.stop

    def explain_and_stop(query):
        query.explain()
        original_stop(query)

    repair.merge_into_silver(live_lake, live_lake.read_bronze())
    add_file(
        live_lake.bronze,
        [bronze_row("yesterday", at(2)), bronze_row("new", at(3))],
        schemas.BRONZE,
    )
    monkeypatch.setattr(
        silver_job,
        "by_size",
        lambda lookup_df: skew.by_size(lookup_df, broadcast_limit=0),
    )
    monkeypatch.setattr(StreamingQuery, "stop", explain_and_stop)
    reconfigured_lake = live_lake.with_settings(state_partitions=3)
    flow, _ = silver_job.flows(reconfigured_lake)
    run_flows(reconfigured_lake, [flow])
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert plans and all(
        "InMemoryTableScan" in plan and "ENSURE_REQUIREMENTS" not in plan
        for plan in plans
    )
    assert values(live_lake.read_silver(), "event_id") == [
        "new",
        "stored",
        "today",
        "yesterday",
    ]
    assert [lookup.storageLevel.useMemory for lookup in flow.lookups] == [False]


def test_appends_use_zstd_unless_session_sets_codec(live_lake, tmp_path):
    repair.merge_into_silver(live_lake, live_lake.read_bronze())
    writers.append(live_lake.read_bronze(), str(tmp_path / "default"))
    with temporary_options(
        live_lake.spark, {"spark.sql.parquet.compression.codec": "snappy"}
    ):
        writers.append(live_lake.read_bronze(), str(tmp_path / "named"))
    assert (
        get_compression_codecs(live_lake.silver)
        == get_compression_codecs(tmp_path / "default")
        == {"ZSTD"}
    )
    assert get_compression_codecs(tmp_path / "named") == {"SNAPPY"}


def test_compaction_respects_target_file_size_for_highly_compressed_source(
    spark, tmp_path
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    file_bytes = 200_000
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "md5(string(id)) AS event_id", "DATE '2025-09-04' AS event_date"
    )
    writers.append(df, str(source), "event_date")
    compaction.compact(spark, str(source), str(target), target_file_bytes=file_bytes)
    assert (
        max(path.stat().st_size for path in target.rglob("*.parquet")) < 2 * file_bytes
    )
