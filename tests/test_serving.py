"""Tests for the dashboard and saved SQL reports on a partitioned Gold table."""

import logging
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import at, create_df, metrics_row, records, silver_row, values
from tillstream import schemas
from tillstream.errors import MissingInputError
from tillstream.operators import service_levels, serving
from tillstream.operators.gold import METRICS
from tillstream.plans import repair
from tillstream.plans.dashboard import Dashboard
from tillstream.plans.saved_sql import list_bundled_reports, run_saved_sql
from tillstream.queries.serving import dashboard_refresh
from tillstream.sources import writers


def write_metrics(lake, rows):
    writers.create(
        create_df(lake.spark, rows, METRICS.schema), lake.gold(METRICS), "window_date"
    )


def test_null_metrics_default_to_zero_with_unknown_status(spark):
    null_row = metrics_row(
        **dict.fromkeys(
            [serving.COUNT, serving.MEAN, serving.P95, "latest_event_ts_seen"]
        )
    )
    (row,) = records(
        serving.headline(create_df(spark, [null_row], METRICS.schema), F.lit(at(5)))
    )
    assert list(row.values())[4:] == [0, 0.0, 0.0, None, "unknown", "unknown"]


@pytest.mark.parametrize(("low_rows", "passed"), [(1, True), (2, False)])
def test_validation_allows_p95_below_mean_in_under_half_of_rows(
    spark, low_rows, passed
):
    rows = [
        metrics_row(at(minute), p95_processing_delay_sec=1 if minute < low_rows else 99)
        for minute in range(4)
    ]
    rule_results = dict(
        values(
            service_levels.validate(create_df(spark, rows, METRICS.schema)),
            "rule",
            "passed",
        )
    )
    assert rule_results == dict.fromkeys(rule_results, True) | {"p95_below_avg": passed}


def test_dashboard_reads_only_required_partitions(lake, caplog):
    write_metrics(
        lake,
        [
            metrics_row(start)
            for start in (at(days=-9), at(0, days=-1), at(1, days=-1), at(0))
        ],
    )
    for file in Path(lake.gold(METRICS), "window_date=2025-08-26").glob("*.parquet"):
        file.write_text("made-up damage")
    Path(lake.gold(METRICS), "window_date=2025-09-05").mkdir()
    dashboard = Dashboard(lake, clock=lambda _: at(1))
    with caplog.at_level(logging.INFO, "tillstream"):
        assert values(dashboard.headline(), "window_start", "freshness_status") == [
            (at(0), "healthy")
        ]
        assert values(dashboard.trend(), "window_start") == [at(1, days=-1), at(0)]
        assert dashboard.recent_rows(days=3).count() == 3
    expected_counts = {"headline": 1, "trend": 2, "recent_rows": 3}
    assert caplog.messages == [
        f"query={name} outcome=ok rows={count}"
        for name, count in expected_counts.items()
    ]


def test_collecting_dashboard_result_does_not_rescan_table(lake):
    write_metrics(lake, [metrics_row(at(minute)) for minute in (2, 0, 1)])
    trend_df = Dashboard(lake, clock=lambda _: at(3)).trend()
    for file in Path(lake.gold(METRICS)).rglob("*.parquet"):
        file.write_text("made-up damage")
    assert values(trend_df, "window_start") == [at(0), at(1), at(2)]


def test_freshness_uses_wall_clock_by_default(lake):
    write_metrics(lake, [metrics_row(latest_event_ts_seen=at())])
    (gap_sec,) = values(Dashboard(lake).headline(), "freshness_gap_sec")
    assert gap_sec == pytest.approx((datetime.now(UTC) - at()).total_seconds(), abs=120)


def test_dashboard_accepts_empty_table_but_raises_on_missing_table(lake, caplog):
    with caplog.at_level(logging.INFO, "tillstream"):
        with pytest.raises(MissingInputError):
            Dashboard(lake).headline()
        write_metrics(lake, [])
        assert Dashboard(lake).headline().isEmpty()
    assert [message.split()[1] for message in caplog.messages] == [
        "outcome=failed",
        "outcome=no_data",
    ]


def test_env_var_overrides_dashboard_metrics_path(lake, empty_dir, monkeypatch):
    write_metrics(lake, [metrics_row()])
    monkeypatch.setenv("TILLSTREAM_METRICS_PATH", lake.gold(METRICS))
    assert values(dashboard_refresh(lake.spark, empty_dir), "window_start") == [at()]


def test_saved_sql_resolves_all_gold_tables_by_name(lake, tmp_path):
    repair.upsert_gold(
        lake,
        create_df(
            lake.spark, [silver_row("a"), silver_row("b", delay=500)], schemas.SILVER
        ),
    )
    sql_path = tmp_path / "own.sql"
    sql_path.write_text(
        "-- {a comment}\nSELECT sum(events_count) AS events FROM events_per_minute;\n"
    )
    assert values(run_saved_sql(lake, str(sql_path)), "events") == [2]
    slowest_minutes_df = run_saved_sql(lake, "slowest_minutes")
    assert values(
        slowest_minutes_df, "p99_delay_sec", "events_count", "slow_events"
    ) == [(500, 2, 1)]
    assert all(
        run_saved_sql(lake, report).count() == 1 for report in list_bundled_reports()
    )
    with pytest.raises(
        MissingInputError,
        match="nothing.sql is neither an SQL file nor one of the reports",
    ):
        run_saved_sql(lake, "nothing.sql")
