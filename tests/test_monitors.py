"""Tests for streaming monitor behavior across restarts."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    add_file,
    at,
    bronze_row,
    delete_last_commit,
    line_rows,
    record_row,
    silver_row,
    values,
)
from tillstream import schemas
from tillstream.config import LandingFormat
from tillstream.errors import ConfigurationError
from tillstream.streaming import monitors
from tillstream.streaming.flows import run_flows


def restart_monitor(lake, monitor):
    flow = monitor(lake)
    run_flows(lake, [flow])
    return monitors.read_monitor_output(lake, flow)


def run_monitor_with_events(lake, monitor, *rows):
    add_file(lake.silver, list(rows), schemas.SILVER)
    return restart_monitor(lake, monitor)


def test_latency_alert_fires_once_when_over_five_percent_of_events_are_slow(lake):
    def minute_rows(start, fast_count, slow_delay):
        return [silver_row(event_ts=at(start))] * fast_count + [
            silver_row(event_ts=at(start), delay=slow_delay)
        ]

    run_monitor_with_events(
        lake,
        monitors.latency_alerts,
        *minute_rows(0, 19, 900),
        *minute_rows(1, 18, 300),
        *minute_rows(5, 0, 900),
    )
    alerts_df = run_monitor_with_events(
        lake,
        monitors.latency_alerts,
        *minute_rows(1, 0, 900),
        silver_row(event_ts=at(8)),
    )
    assert values(alerts_df, "window_start", "status") == [
        (at(1), "warning"),
        (at(5), "critical"),
    ]


def test_open_session_survives_restart(lake):
    assert run_monitor_with_events(
        lake, monitors.store_sessions, silver_row("a", at(0))
    ).isEmpty()
    sessions_df = run_monitor_with_events(
        lake, monitors.store_sessions, silver_row("b", at(30)), silver_row("c", at(62))
    )
    assert values(sessions_df, "session_start", "session_end", "events_count") == [
        (at(0), at(60), 2)
    ]


def test_each_event_is_in_twelve_rolling_windows(lake):
    run_monitor_with_events(
        lake,
        monitors.rolling_health,
        silver_row("a", at(0)),
        silver_row("b", at(30), channel="store"),
    )
    windows_df = run_monitor_with_events(
        lake, monitors.rolling_health, silver_row("c", at(200), channel="mobile")
    )
    expected = [(at(minutes), 1) for minutes in range(5, 61, 5)]
    assert (
        values(windows_df.where("channel = 'web'"), "window_end", "events_count")
        == expected
    )


def test_reject_rates_count_rows_with_null_event_time(lake):
    for batch in ([bronze_row("a")], [bronze_row("b", None), bronze_row("c", at(3))]):
        add_file(lake.bronze, batch, schemas.BRONZE)
        rates_df = restart_monitor(lake, monitors.reject_rates)
    assert values(rates_df, "window_start", "row_count", "reject_rate") == [
        (at(0), 2, 0.5)
    ]


def test_store_freshness_is_idempotent_and_monotonic(lake):
    run_monitor_with_events(
        lake,
        monitors.store_freshness,
        silver_row("new", at(9)),
        silver_row("other", store_id=102),
    )
    run_monitor_with_events(
        lake, monitors.store_freshness, silver_row("straggler", at(days=-3))
    )
    delete_last_commit(lake.checkpoint("store_freshness"))
    freshness_df = restart_monitor(lake, monitors.store_freshness)
    assert values(freshness_df, "store_id", "events_count", "latest_event_id") == [
        (101, 2, "new"),
        (102, 1, "other"),
    ]


def test_store_freshness_deletes_only_versions_from_current_run(lake, monkeypatch):
    monkeypatch.setattr(monitors, "VERSIONS_KEPT", 1)
    run_monitor_with_events(lake, monitors.store_freshness, silver_row("a"))
    add_file(lake.silver, [silver_row("b")], schemas.SILVER)
    freshness_df = run_monitor_with_events(
        lake.with_settings(max_files_per_trigger=1),
        monitors.store_freshness,
        silver_row("c"),
    )
    assert values(freshness_df, "events_count") == [3]
    versions = Path(lake.monitor("store_freshness")).glob("batch-*")
    assert sorted(int(version.name.split("-")[1]) for version in versions) == [0, 2]


def test_feed_pairs_joins_across_restarts_and_evicts_expired_state(lake, tmp_path):
    with pytest.raises(ConfigurationError, match="line_archive"):
        monitors.feed_pairs(lake)
    lake = lake.with_settings(
        landing_format=LandingFormat.LINE_ARCHIVE,
        topic_archive_path=str(tmp_path / "topic"),
    )

    def run_and_count_state_rows(lines, records):
        add_file(lake.landing, lines, schemas.RAW_LINES)
        add_file(lake.settings.topic_archive_path, records, schemas.TOPIC_RECORDS)
        return run_flows(lake, [monitors.feed_pairs(lake)])[-1].state_rows

    early_record = record_row(1, b"y", at(29))
    run_and_count_state_rows(
        line_rows(["x", *map(str, range(20))], "1", at(30)), [early_record]
    )
    assert (
        run_and_count_state_rows(
            line_rows(["y"], "2", at(31)), [early_record, record_row(2, b"x", at(40))]
        )
        > 20
    )
    assert (
        run_and_count_state_rows(
            line_rows(["z"], "3", at(150)), [record_row(3, b"other", at(150))]
        )
        == 3
    )
    pairs_df = monitors.read_monitor_output(lake, monitors.feed_pairs(lake))
    assert values(pairs_df, "source_file", "msg_offset", "topic_lead_ms") == [
        ("1", 2, -600_000),
        ("2", 1, 120_000),
    ]


def test_hot_join_key_is_salted_from_next_hour_without_losing_matches(lake, tmp_path):
    lake = lake.with_settings(
        landing_format=LandingFormat.LINE_ARCHIVE,
        topic_archive_path=str(tmp_path / "topic"),
    )
    for offset, (minute, line_count) in enumerate({45: 1, 49: 100, 62: 100}.items()):
        add_file(
            lake.landing,
            line_rows(["beat"] * line_count, str(minute), at(minute)),
            schemas.RAW_LINES,
        )
        add_file(
            lake.settings.topic_archive_path,
            [record_row(offset, b"beat", at(minute - 8))],
            schemas.TOPIC_RECORDS,
        )
        pairs_df = restart_monitor(lake, monitors.feed_pairs)
    assert values(pairs_df.groupBy("msg_offset").count(), "msg_offset", "count") == [
        (0, 1),
        (1, 101),
        (2, 201),
    ]
    hot_keys = json.loads(
        Path(lake.checkpoint("feed_pairs"), "_hot_texts.json").read_text()
    )
    assert [hour for _, hour in hot_keys["in_lines"]] == [at(60).timestamp() // 3600]


def test_reject_rates_include_rows_quarantined_for_clock_skew(lake):
    rows = [
        bronze_row("a"),
        bronze_row("ahead", at(60), _ingest_ts=at()),
        bronze_row("c", at(3)),
    ]
    add_file(lake.bronze, rows, schemas.BRONZE)
    assert values(
        restart_monitor(
            lake.with_settings(max_clock_lead_sec=90), monitors.reject_rates
        ),
        "reject_rate",
    ) == [0.5]
