"""Tests for physical plan properties that determine job cost at scale."""

import re
from datetime import date

import pytest

from tests.builders import get_physical_plan
from tillstream import schemas
from tillstream.operators import silver
from tillstream.queries import (
    cleaning,
    gold,
    ingestion,
    operations,
    quality,
    sales,
    serving,
    timeliness,
)
from tillstream.queries.inputs import BRONZE_EVENTS, SILVER_EVENTS
from tillstream.session import temporary_options


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def get_plan_before_shuffle(plan: str) -> str:
    """Return the plan from the first scan to the first shuffle. Operator details are listed in execution order."""
    return re.split(
        r"^\(\d+\) Exchange", plan[plan.index("(1) Scan") :], flags=re.MULTILINE
    )[0]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (gold.gold_events_per_minute, {"event_ts"}),
        (
            gold.gold_hourly_metrics,
            {"event_ts", "processing_delay_sec", "delay_bucket"},
        ),
        (ingestion.topic_offset_audit, set(schemas.LOG_POSITION)),
        (quality.store_clock_skew, {"store_id", "event_ts", "_ingest_ts"}),
        (sales.top_skus_per_store, {"event_date", "store_id", "sku", "qty"}),
        (timeliness.latency_divergence, {"event_ts", "processing_delay_sec"}),
    ],
)
def test_reports_prune_columns_and_aggregate_before_shuffle(
    spark, sample_dir, query, columns
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert get_scanned_columns(plan) == columns
    assert "partial_count" in get_plan_before_shuffle(plan)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.bronze_ingest,
        cleaning.silver_enrich_events,
        quality.quarantine_reasons,
    ],
)
def test_decoding_and_validation_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        serving.dashboard_refresh,
        serving.dashboard_recent_rows,
        serving.newest_metric_rows,
        serving.events_volume_newest_windows,
        serving.delay_in_minutes_and_hours,
        serving.saved_sql_health_report,
    ],
)
def test_latest_row_queries_avoid_global_sort(spark, sample_dir, query, monkeypatch):
    # Materializing the dashboard result would truncate its lineage and hide the plan under test.
    monkeypatch.setattr("tillstream.plans.dashboard.materialize", lambda df: df)
    plan = get_physical_plan(query(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_date_range_read_prunes_partitions(spark, sample_dir):
    plan = get_physical_plan(operations.silver_date_range_read(spark, sample_dir))
    assert re.search(r"PartitionFilters: .*>= 2025-09-03.*<= 2025-09-05", plan)


def test_validation_filters_are_pushed_down(spark, sample_dir):
    pushed_filters = re.search(
        r"PushedFilters: (.*)",
        get_physical_plan(cleaning.dedup_by_event_id(spark, sample_dir)),
    )[1]
    assert all(
        rule in pushed_filters
        for rule in ("IsNotNull(event_id)", "GreaterThan(qty,0)", "In(channel")
    )


@pytest.mark.parametrize(
    "keep",
    [
        lambda bronze_df, existing_df: silver.first_deliveries(bronze_df),
        silver.new_events,
        lambda bronze_df, existing_df: silver.new_events_in_date_range(
            bronze_df, existing_df, date(2025, 9, 8), date(2025, 9, 10)
        ),
    ],
    ids=["replay", "merge", "backfill"],
)
def test_duplicate_ids_are_dropped_before_shuffle(spark, sample_dir, keep):
    with temporary_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            keep(
                BRONZE_EVENTS.read(spark, sample_dir),
                SILVER_EVENTS.read(spark, sample_dir),
            )
        )
    assert "row_number(), 1, Partial" in get_plan_before_shuffle(plan)
