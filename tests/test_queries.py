"""Tests comparing each query with its reference SQL on realistic, edge-case and empty tables."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import get_physical_plan
from tests.compare import assert_same_rows, table_to_rows, run_sql
from tillstream import schemas
from tillstream.queries import (
    catalog,
    cleaning,
    gold,
    operations,
    quality,
    serving,
    get_reference_sql,
)

QUERIES_WITH_SQL = {
    name: query for name, query in catalog().items() if get_reference_sql(query)
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield futures for each selected case's plan and rows. Cases run concurrently, as each leaves most cores idle."""

    def run_query(name, data_dir):
        result_df = QUERIES_WITH_SQL[name](spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(request, runs, tables, name):
    plan, actual = runs[name, tables].result()
    assert_same_rows(
        actual,
        run_sql(
            request.getfixturevalue(tables), get_reference_sql(QUERIES_WITH_SQL[name])
        ),
    )
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_on_edge_case_tables(awkward_dir, name):
    assert run_sql(awkward_dir, get_reference_sql(QUERIES_WITH_SQL[name])).num_rows > 0


def assert_single_run_id(table):
    assert set(table["_job_version"].to_pylist()) <= {"v1.0"}
    assert len({uuid.UUID(run_id) for run_id in table["_run_id"].to_pylist()}) == min(
        1, table.num_rows
    )


def test_silver_stream_keeps_one_intact_record_per_valid_id(spark, data_dir):
    actual = cleaning.silver_clean_stream(spark, data_dir).toArrow()
    candidates = run_sql(data_dir, cleaning.SILVER_CANDIDATES_SQL)
    assert sorted(actual["event_id"].to_pylist()) == sorted(
        set(candidates["event_id"].to_pylist())
    )
    assert set(table_to_rows(actual.select(candidates.column_names))) <= set(
        table_to_rows(candidates)
    )
    assert_single_run_id(actual)


def test_quarantine_stream_writes_all_invalid_rows(spark, data_dir):
    actual = cleaning.silver_quarantine_stream(spark, data_dir).toArrow()
    assert_same_rows(
        actual.drop(["_run_id", "_job_version"]),
        run_sql(data_dir, cleaning.QUARANTINED_ROWS_SQL),
    )
    assert_single_run_id(actual)


def test_content_dedup_stream_keeps_one_source_record_per_payload(spark, data_dir):
    actual_rows = table_to_rows(
        cleaning.dedup_by_content_stream(spark, data_dir).toArrow()
    )
    valid_rows = set(
        table_to_rows(
            run_sql(data_dir, cleaning.SILVER_CANDIDATES_SQL).select(
                schemas.EVENT.names
            )
        )
    )
    assert set(actual_rows) <= valid_rows
    assert sorted(row[1:] for row in actual_rows) == sorted(
        {row[1:] for row in valid_rows}
    )


def test_minute_metrics_stream_writes_closed_windows(spark, data_dir):
    actual = gold.gold_minute_metrics_stream(spark, data_dir).toArrow()
    assert_same_rows(
        actual.drop(["computed_at"]), run_sql(data_dir, gold.CLOSED_MINUTE_FIGURES_SQL)
    )
    assert actual["computed_at"].null_count == 0


def test_compaction_preserves_counts_and_writes_one_file_per_partition(spark, data_dir):
    report = operations.silver_compaction(spark, data_dir).toArrow()
    assert_same_rows(
        report.drop(["file_count"]),
        run_sql(data_dir, quality.SILVER_PARTITION_COUNTS_SQL),
    )
    assert set(report["file_count"].to_pylist()) <= {1}


def test_progress_report_counts_all_input_and_dropped_late_rows(spark, awkward_dir):
    batches = (
        operations.stream_progress_report(spark, awkward_dir).toArrow().to_pylist()
    )
    for stream, table in {
        "silver": "bronze_events",
        "quarantine": "bronze_events",
        "gold": "silver_events",
    }.items():
        stream_batches = [batch for batch in batches if batch["stream"] == stream]
        assert [batch["batch_id"] for batch in stream_batches] == list(
            range(len(stream_batches))
        )
        assert (
            sum(batch["input_rows"] for batch in stream_batches)
            == run_sql(awkward_dir, f"FROM {table}").num_rows
        )
        assert (sum(batch["late_rows"] for batch in stream_batches) > 0) == (
            stream != "quarantine"
        )
        assert (
            (stream_batches[0]["state_rows"] > 0)
            == (stream_batches[-1]["watermark"] is not None)
            == (stream != "quarantine")
        )


@pytest.mark.parametrize(
    ("query", "order", "newest_first"),
    [
        (serving.dashboard_trend, ["days", "window_start"], False),
        (serving.delay_trend, ["window_start"], False),
        (serving.dashboard_recent_rows, ["window_start", "computed_at"], True),
        (serving.saved_sql_health_report, ["window_start", "computed_at"], True),
        (serving.newest_metric_rows, ["window_start", "computed_at"], True),
        (serving.events_volume_newest_windows, ["window_start"], True),
        (serving.delay_in_minutes_and_hours, ["window_start"], True),
    ],
)
def test_serving_queries_return_sorted_rows(
    spark, awkward_dir, query, order, newest_first
):
    sort_keys = table_to_rows(query(spark, awkward_dir).toArrow().select(order))
    assert sort_keys == sorted(sort_keys, reverse=newest_first)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in catalog().values())
