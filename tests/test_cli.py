from datetime import date, timedelta

import pytest

from tests.builders import (
    add_file,
    at,
    bronze_row,
    event_json,
    write_landing_file,
    values,
)
from tillstream import cli, schemas
from tillstream.lake import Lake
from tillstream.operators.gold import EVENTS
from tillstream.queries import catalog, gold, operations
from tillstream.queries.parameters import get_parameter_defaults, parse_arguments


@pytest.fixture
def run(lake, capsys, monkeypatch):
    """Provide a helper that runs a CLI command with the test's lake and Spark session and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda name: lake.spark)
    monkeypatch.setenv("TILLSTREAM_ROOT", lake.settings.root)

    def run_command(*args, status=0):
        assert cli.main(["--set", "state_partitions=2", *map(str, args)]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_streaming_jobs_and_downstream_commands(lake, run, tmp_path):
    write_landing_file(
        lake.landing, "1.json", [event_json("a"), event_json("b", at(5))]
    )
    for job in ("bronze", "silver", "gold"):
        run(job, "--once")
    run("monitor", "latency_alerts", "store_freshness", "--once")
    assert "latency_alerts" in run("progress")
    assert "critical" in run("dashboard")
    assert "freshness_gap_sec" in run("sql", "health_report")
    run("query", "silver_partition_counts", "--output", tmp_path / "counts")
    assert values(lake.spark.read.parquet(str(tmp_path / "counts")), "row_count") == [2]
    run("compact", tmp_path / "compacted")
    assert values(lake.spark.read.parquet(str(tmp_path / "compacted")), "event_id") == [
        "a",
        "b",
    ]


def test_scheduled_run_and_repair_commands(lake, run, tmp_path):
    def read_event_counts():
        return values(
            Lake.open(lake.spark, lake.settings).read_gold(EVENTS),
            "window_start",
            "events_count",
        )

    write_landing_file(
        lake.landing,
        "1.json",
        [event_json("a"), event_json("b", channel="WEB"), event_json("c", at(5))],
    )
    run("run")
    assert read_event_counts() == [(at(0), 1)]
    run("readmit", "--preview", tmp_path / "sorted")
    assert values(
        lake.spark.read.parquet(str(tmp_path / "sorted" / "readmitted")), "event_id"
    ) == ["b"]
    run("readmit")
    assert read_event_counts() == [(at(0), 2)]
    run("backfill", "2025-09-04", "2025-09-05")
    assert values(lake.read_silver(), "event_id") == ["a", "b", "c"]
    run("upsert", "2025-09-04")
    assert read_event_counts() == [(at(0), 2), (at(5), 1)]
    run("replay")
    assert read_event_counts() == [(at(0), 2)]
    run("compare", "--output", tmp_path / "compared")
    comparison_df = lake.spark.read.parquet(str(tmp_path / "compared")).where(
        f"table_name = '{EVENTS.name}'"
    )
    assert values(comparison_df, "same", "changed", "only_stored", "only_rebuilt") == [
        (1, 0, 1, 0)
    ]


def test_lists_queries_and_runs_query_on_data_dir(run, sample_dir):
    assert "missing_windows: The stretches of minutes" in run("queries")
    assert "bronze" in run("query", "layer_row_counts", "--data-dir", sample_dir)


def test_merge_since_date_and_parameterized_query(lake, run, tmp_path):
    rows = [
        bronze_row("before", at(days=-1)),
        bronze_row("late", at(days=-1), _ingest_ts=at()),
        bronze_row("new"),
    ]
    add_file(lake.bronze, rows, schemas.BRONZE)
    run("merge", "--since", "2025-09-04")
    assert values(lake.read_silver(), "event_id") == ["late", "new"]
    run(
        "query",
        "silver_date_range_read",
        "--arg",
        "first=2025-09-04",
        "--output",
        tmp_path / "read",
    )
    assert values(lake.spark.read.parquet(str(tmp_path / "read")), "event_id") == [
        "new"
    ]


def test_parse_arguments_infers_types_from_defaults():
    assert parse_arguments(gold.gold_hourly_metrics, {"length": "15 minutes"}) == {
        "length": timedelta(minutes=15)
    }
    assert parse_arguments(
        operations.gold_restart_recovery, {"restart_at": "2025-09-04T12:00"}
    ) == {"restart_at": at()}
    assert parse_arguments(
        operations.silver_backfill_dates, {"last": "2025-09-09"}
    ) == {"last": date(2025, 9, 9)}
    for query in catalog().values():
        defaults = get_parameter_defaults(query)
        assert (
            parse_arguments(
                query, {name: str(value) for name, value in defaults.items()}
            )
            == defaults
        )


def test_user_errors_exit_with_message_instead_of_traceback(run):
    assert "Silver is missing" in run("gold", status=2)
    assert "record of batches is missing" in run("progress", status=2)
    assert "neither an SQL file" in run("sql", "nothing.sql", status=2)
    assert "unknown settings: colour" in run("--set", "colour=red", "run", status=2)
    assert "NAME=VALUE" in run("--set", "colour", "run", status=2)
    assert "raw_lines" in run("query", "resent_files", status=2)
    assert "takes length, not width" in run(
        "query", "gold_hourly_metrics", "--arg", "width=1h", status=2
    )
    assert "no valid value" in run(
        "query", "gold_hourly_metrics", "--arg", "length=15", status=2
    )
