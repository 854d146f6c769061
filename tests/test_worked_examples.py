"""Boundary-value tests for report queries, using small inputs and hand-computed results."""

from datetime import date, timedelta

import pytest

from tests.awkward_tables import TABLE_SCHEMAS
from tests.builders import (
    at,
    bronze_row,
    line_rows,
    metrics_row,
    record_row,
    silver_row,
    values,
    write_file,
)
from tillstream.queries import ingestion, live, quality, sales, timeliness

DAY = date(2025, 9, 4)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns its sorted rows."""

    def run_query(query, *args, **tables):
        for name, rows in tables.items():
            write_file(tmp_path / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
        result_df = query(spark, str(tmp_path), *args)
        return values(result_df, *result_df.columns)

    return run_query


def make_delayed_rows(event_ts, *delays, **overrides):
    return [
        silver_row(f"{event_ts} {i}", event_ts, delay, **overrides)
        for i, delay in enumerate(delays)
    ]


def test_event_is_dropped_only_if_all_deliveries_are_at_or_before_watermark(answer):
    first_batch = [
        bronze_row("mark", at(20), _ingest_ts=at(21)),
        bronze_row("alongside", at(0), _ingest_ts=at(21)),
    ]
    first_batch.append(bronze_row("invalid", at(99), _ingest_ts=at(21), qty=0))
    second_batch = [
        ("on", at(10)),
        ("on", at(9)),
        ("beside", at(10) + MICROSECOND),
        ("retried", at(0)),
        ("retried", at(11)),
    ]
    rows = first_batch + [
        bronze_row(event_id, ts, _ingest_ts=at(22)) for event_id, ts in second_batch
    ]
    assert answer(timeliness.late_event_audit, bronze_events=rows) == [
        ("on", at(9), at(22), at(10), 2)
    ]


def test_streaming_count_excludes_rows_arriving_after_window_closes(answer):
    rows = [silver_row(event_ts=ts, _ingest_ts=at(9)) for ts in (at(0), at(4))]
    rows += [
        silver_row(event_ts=ts, _ingest_ts=at(10)) for ts in (at(0), at(1, 59), at(2))
    ]
    expected = [
        (at(0), 1, 2, "changed"),
        (at(1), 0, 1, "only_replay"),
        (at(2), 1, 1, "same"),
        (at(4), 1, 1, "same"),
    ]
    assert answer(timeliness.gold_replay_parity, silver_events=rows) == expected


def test_lag_equal_to_threshold_is_late(answer):
    rows = [silver_row(event_ts=at(5), _ingest_ts=at(6))]
    rows += [
        silver_row(event_ts=ts, _ingest_ts=at(7))
        for ts in (at(0), at(0) + MICROSECOND, at(4))
    ]
    late_counts = {1: 3, 2: 2, 5: 1, 10: 0, 30: 0, 60: 0, 1440: 0}
    expected = [
        ("web", limit, 4, count, count / 4) for limit, count in late_counts.items()
    ]
    assert answer(timeliness.lateness_limit_tradeoff, silver_events=rows) == expected


def test_bucket_shares(answer):
    expected = [
        (at(), "5_30s", 2, 4, 0.5),
        (at(), "gte_120s", 1, 4, 0.25),
        (at(), "lt_5s", 1, 4, 0.25),
    ]
    assert (
        answer(
            timeliness.delay_bucket_share,
            silver_events=make_delayed_rows(at(0, 59), 4, 5, 29, 120),
        )
        == expected
    )


def test_divergence_ratio_is_null_when_mean_is_not_positive(answer):
    rows = make_delayed_rows(at(0), -3, 3) + make_delayed_rows(at(1), *[1] * 19, 21)
    expected = [(at(0), 2, 0.0, 3, 3.0, None), (at(1), 20, 2.0, 1, -1.0, 0.5)]
    assert answer(timeliness.latency_divergence, silver_events=rows) == expected


def test_incident_spans_midnight_and_ends_at_low_latency_or_empty_window(answer):
    delays = {719: 300, 720: 899, 721: 299, 722: 900, 724: 300}
    rows = [
        row
        for minute, delay in delays.items()
        for row in make_delayed_rows(at(minute), delay)
    ]
    assert answer(timeliness.latency_incidents, silver_events=rows) == [
        (at(719), at(721), 2, 2, 899, "warning"),
        (at(722), at(723), 1, 1, 900, "critical"),
        (at(724), at(725), 1, 1, 300, "warning"),
    ]


def test_drift_is_slope_of_lower_medians(answer):
    rows = (
        make_delayed_rows(at(0), 10, 99)
        + make_delayed_rows(at(60), 12)
        + make_delayed_rows(at(180), 1, 16, 50)
    )
    rows += make_delayed_rows(at(), 7, channel="store")
    expected = [(DAY, "store", 1, None, 7, 7), (DAY, "web", 3, 2.0, 10, 16)]
    assert answer(timeliness.latency_drift, silver_events=rows) == expected


def test_outlier_detection_requires_100_events_per_date(answer):
    rows = [
        *make_delayed_rows(at(), *[5] * 99),
        silver_row("slow", at(), 6),
        *make_delayed_rows(at(days=1), *[5] * 98, 999),
    ]
    assert answer(timeliness.delay_outliers, silver_events=rows) == [
        ("slow", DAY, 101, "web", "landing/1.json", 6, 5)
    ]


def test_detects_missing_windows(answer):
    rows = [
        silver_row(event_ts=ts)
        for ts in (at(0), at(2) - MICROSECOND, at(3), at(days=2))
    ]
    assert answer(timeliness.missing_windows, silver_events=rows) == [
        (at(2), at(3), 1),
        (at(4), at(days=2), 2876),
    ]


@pytest.mark.parametrize(
    ("count", "kinds"), [(18, ["spike"]), (17, []), (3, []), (2, ["drop"])]
)
def test_spike_and_drop_thresholds_are_triple_and_one_third_of_baseline(
    answer, count, kinds
):
    rows = [
        silver_row(event_ts=at(minute)) for minute in [*range(30)] * 6 + [30] * count
    ]
    expected = [(at(30), count, 6.0, kind) for kind in kinds]
    assert answer(timeliness.volume_spikes_and_drops, silver_events=rows) == expected


def test_freshness_at_each_minute_boundary(answer):
    arrivals = [
        (at(0, 50) + MICROSECOND, at(1)),
        (at(1, 50), at(1, 55)),
        (at(0), at(2, 30)),
        (at(4, 5), at(4)),
    ]
    rows = [
        silver_row(event_ts=event_ts, _ingest_ts=ingest_ts)
        for event_ts, ingest_ts in arrivals
    ]
    assert answer(timeliness.freshness_timeline, silver_events=rows) == [
        (at(1), at(0, 50) + MICROSECOND, 9, "healthy"),
        (at(2), at(1, 50), 10, "warning"),
        (at(3), at(1, 50), 70, "critical"),
        (at(4), at(4, 5), 0, "healthy"),
    ]


def test_backlog_excludes_events_with_negative_delay(answer):
    rows = make_delayed_rows(at(0), 59, 60, 180) + make_delayed_rows(at(1), -1)
    expected = [(at(0), 3, 2, 2), (at(1), 1, 1, 1), (at(3), 0, 1, 0)]
    assert answer(timeliness.ingest_backlog, silver_events=rows) == expected


def test_stoppage_requires_gap_of_at_least_one_hour(answer):
    rows = [
        silver_row(event_ts=ts) for ts in (at(0), at(60), at(120) - MICROSECOND)
    ] + [silver_row(store_id=7)]
    expected = [(7, at(0), None, 7199), (101, at(0), at(60), 3600)]
    assert answer(timeliness.store_stoppages, silver_events=rows) == expected


def test_stores_with_equal_delays_share_a_rank(answer):
    rows = (
        make_delayed_rows(at(), 119, 300, store_id=1)
        + make_delayed_rows(at(), 120, 300, store_id=2)
        + make_delayed_rows(at(), -1, store_id=3)
    )
    assert answer(timeliness.store_daily_sla, silver_events=rows) == [
        (DAY, 1, 2, 0.5, 300, "warning", 1),
        (DAY, 2, 2, 0.0, 300, "warning", 1),
        (DAY, 3, 1, 1.0, -1, "healthy", 3),
    ]


def test_unpriced_events_are_excluded_from_revenue_only(answer):
    rows = [
        silver_row(qty=2, price=1.25),
        silver_row(qty=3, price=float("nan"), channel="store"),
    ]
    assert answer(sales.daily_revenue_report, silver_events=rows) == [
        ("channel", DAY, 101, "store", 1, 3, 0.0, 1),
        ("channel", DAY, 101, "web", 1, 2, 2.5, 0),
        ("day", DAY, None, None, 2, 5, 2.5, 1),
        ("store", DAY, 101, None, 2, 5, 2.5, 1),
        ("total", None, None, None, 2, 5, 2.5, 1),
    ]


def test_tied_skus_rank_in_byte_order_and_weeks_start_on_monday(answer):
    rows = [silver_row(sku=sku) for sku in ("é", "b", "a", "B", "", "z")]
    rows += [silver_row(event_ts=at(days=days), sku="z") for days in (3, 4)]
    first_week = [
        (date(2025, 9, 1), 101, rank, sku, 1, 1)
        for rank, sku in enumerate(["", "B", "a", "b"], start=2)
    ]
    expected = [
        (date(2025, 9, 1), 101, 1, "z", 2, 2),
        *first_week,
        (date(2025, 9, 8), 101, 1, "z", 1, 1),
    ]
    assert answer(sales.top_skus_per_store, silver_events=rows) == expected


def test_resent_file_detection_requires_same_lines_in_same_order(answer):
    renumbered = [
        row | {"line_no": 5 * row["line_no"]}
        for row in line_rows(["x", ""], "a", at(0, 1))
    ]
    rows = (
        line_rows(["x", ""], "c", at(0, 0.9))
        + line_rows(["x", ""], "b", at(0, 0.9))
        + line_rows(["", "x"], "d")
    )
    assert answer(ingestion.resent_files, raw_lines=rows + renumbered) == [
        ("a", "b", 2, 1),
        ("c", "b", 2, 0),
    ]


def test_file_is_truncated_if_last_line_is_incomplete_json_object(answer):
    # The corrupted lines are synthetic.
    rows = line_rows(["{}", " ", "42", '{"é'], "cut") + line_rows(["{", "{}"], "whole")
    expected = [
        ("cut", at(), 4, 1, 1, 2, 13, True),
        ("whole", at(), 2, 0, 1, 1, 5, False),
    ]
    assert answer(ingestion.landing_file_audit, raw_lines=rows) == expected


def test_offset_audit_counts_gaps_and_duplicates_per_partition(answer):
    rows = [record_row(offset, None) for offset in (62, 63, 63, 65, 200)]
    assert answer(ingestion.topic_offset_audit, topic_records=rows) == [
        ("orders", 0, 62, 201, 4, 1, 135, 2, 134)
    ]


def test_reconciliation_ignores_non_string_ids_and_deduplicates_offsets(answer):
    same, more, empty = (
        f'{{"event_id": "{event_id}"}}' for event_id in ("same", "more", "")
    )
    lines = line_rows([same, more, more, '{"event_id": 7}', '{"event_id": "files"}'])
    records = [record_row(1, same.encode())] * 2 + [
        record_row(2, more.encode(), at(-1)),
        record_row(3, empty.encode()),
    ]
    assert answer(
        ingestion.feed_migration_reconcile, raw_lines=lines, topic_records=records
    ) == [
        ("", 0, 1, "topic_only", at()),
        ("files", 1, 0, "files_only", at()),
        ("more", 2, 1, "count_differs", at(-1)),
    ]


def test_rebuild_parity_counts_matching_changed_missing_and_extra_windows(answer):
    events = [
        row for minute in (0, 1, 3) for row in make_delayed_rows(at(minute, 59), 5, 20)
    ]
    stored_metrics = [
        metrics_row(at(0), events_valid_count=2),
        metrics_row(at(1)),
        metrics_row(at(2)),
    ]
    actual = answer(
        quality.metrics_rebuild_parity,
        silver_events=events,
        minute_metrics=stored_metrics,
    )
    assert actual == [(DAY, 1, 1, 1, 1, False)]


def test_event_over_clock_skew_limit_is_quarantined_without_advancing_watermark(answer):
    first_batch = [
        ("on the limit", at(2)),
        ("beyond", at(2) + MICROSECOND),
        *[("far", at(days=365))] * 2,
    ]
    second_batch = [("late", at(-8)), ("in time", at(-8) + MICROSECOND), ("far", at(1))]
    rows = [
        bronze_row(*event, _ingest_ts=at(i))
        for i, batch in enumerate((first_batch, second_batch))
        for event in batch
    ]
    expected = [
        ("beyond", None, 1),
        ("far", 2, 2),
        ("in time", 2, 0),
        ("on the limit", 1, 0),
    ]
    assert (
        answer(
            live.silver_clock_guard_stream, 120, at(1), at(2), bronze_clock_faults=rows
        )
        == expected
    )
