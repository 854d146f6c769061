"""Test sketches against exact results, and models against brute-force references or holdout days."""

import logging
import math
import random
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import at, create_df, records, silver_row, values
from tests.compare import run_sql
from tillstream import schemas
from tillstream.models import anomalies, forecast, late_arrival, traffic_clusters
from tillstream.models.delay_baseline import compute_delay_baselines
from tillstream.operators import sketches
from tillstream.queries import estimates
from tillstream.queries.inputs import BRONZE_EVENTS, SILVER_EVENTS

DAY = timedelta(days=1)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Use the large dataset instead of the sample, since sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def read_silver_events(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, "FROM silver_events").to_pandas()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_merged_delay_sketch_rank_error_is_within_half_a_percent(spark, data_dir):
    events = read_silver_events(data_dir)
    delays = {
        ("day", day): sorted(group.processing_delay_sec)
        for day, group in events.groupby("event_date")
    }
    delays |= {("total", None): sorted(events.processing_delay_sec)} if delays else {}
    for row in records(estimates.latency_percentile_rollup_approx(spark, data_dir)):
        exact_delays = delays.pop((row["level"], row["event_date"]))
        assert row["events_count"] == (count := len(exact_delays))
        for percentile in (50, 90, 95, 99):
            min_rank = math.floor((percentile - 0.5) * count / 100)
            max_rank = math.ceil((percentile + 0.5) * count / 100)
            assert (
                exact_delays[max(min_rank, 1) - 1]
                <= row[f"p{percentile}_delay_sec"]
                <= exact_delays[max_rank - 1]
            )
    assert not delays


def test_distinct_id_estimates_are_within_two_percent(spark, data_dir):
    events = (
        run_sql(data_dir, "SELECT event_id, _ingest_ts::DATE AS day FROM bronze_events")
        .to_pandas()
        .dropna()
    )
    actual = records(estimates.distinct_events_approx(spark, data_dir))
    assert sorted(row["ingest_date"] for row in actual) == sorted(set(events.day))
    for row in actual:
        daily_events = events[events.day == row["ingest_date"]]
        cumulative_events = events[events.day <= row["ingest_date"]]
        assert row["row_count"] == len(daily_events)
        assert row["distinct_ids"] == pytest.approx(
            daily_events.event_id.nunique(), rel=0.02, abs=2
        )
        assert row["distinct_ids_to_date"] == pytest.approx(
            cumulative_events.event_id.nunique(), rel=0.02, abs=2
        )

    start_date = date(2025, 9, 9)
    end_date = date(2025, 9, 10)
    daily_sketches_df = sketches.daily_id_sketches(BRONZE_EVENTS.read(spark, data_dir))
    exact_count = events[
        (events.day >= start_date) & (events.day <= end_date)
    ].event_id.nunique()
    assert values(
        sketches.distinct_ids_between(daily_sketches_df, start_date, end_date),
        "distinct_ids",
    ) == [pytest.approx(exact_count, rel=0.02)]


def test_sku_sketch_includes_all_frequent_skus_and_excludes_rare_skus(spark, data_dir):
    events = read_silver_events(data_dir)
    frequent_skus = {
        (row["event_date"], row["sku"]): row
        for row in records(estimates.frequent_skus_approx(spark, data_dir))
    }
    daily_counts = events.groupby("event_date").size()
    for (day, sku), count in events.groupby(["event_date", "sku"]).size().items():
        if row := frequent_skus.pop((day, sku), None):
            assert row["day_events"] == daily_counts[day] <= 200 * count
            assert abs(row["estimated_events"] - count) <= 0.005 * daily_counts[day]
        else:
            assert 100 * count < daily_counts[day]
    assert not frequent_skus


def brute_force_sigma_clip(delays: list[int]) -> tuple:
    inliers = delays
    while True:
        mean = Fraction(sum(inliers), len(inliers))
        variance = Fraction(sum(delay**2 for delay in inliers), len(inliers)) - mean**2
        outliers = {
            delay for delay in set(inliers) if (delay - mean) ** 2 > 9 * variance
        }
        if not outliers:
            return (
                len(delays),
                len(inliers),
                pytest.approx(float(mean)),
                pytest.approx(math.sqrt(variance)),
                max(inliers),
            )
        inliers = [delay for delay in inliers if delay not in outliers]


def test_delay_baselines_match_brute_force(spark, data_dir):
    delays_by_store = (
        read_silver_events(data_dir).groupby("store_id").processing_delay_sec
    )
    baselines_df = estimates.store_delay_baseline(spark, data_dir)
    assert values(baselines_df, *baselines_df.columns) == [
        (store, *brute_force_sigma_clip(delays.tolist()))
        for store, delays in delays_by_store
    ]


@pytest.mark.parametrize("task_limit", [1000, 2])
def test_in_task_and_multi_pass_sigma_clipping_match_on_edge_cases(spark, task_limit):
    delays_by_store = {
        1: [7],
        2: [0] * 9 + [10],
        3: [0] * 10 + [-10],
        4: [1, 2, 3] * 10 + [40, -900, 10**6, 6 * 10**10],
        5: [-1, 1] + [0] * 16,
    }
    rows = [
        silver_row(store_id=store) | {"processing_delay_sec": delay}
        for store in delays_by_store
        for delay in delays_by_store[store]
    ]
    baselines_df = compute_delay_baselines(
        create_df(spark, rows, schemas.SILVER), task_limit
    )
    assert values(baselines_df, *baselines_df.columns) == [
        (store, *brute_force_sigma_clip(delays))
        for store, delays in delays_by_store.items()
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
@pytest.mark.parametrize("last_day", [5, 7, 8])
def test_holdout_forecast_error_is_at_most_ten_percent_above_hourly_mean_baseline(
    spark, request, tables, last_day
):
    data_dir = request.getfixturevalue(tables)
    last_date = date(2025, 9, last_day)
    events = read_silver_events(data_dir)
    group_keys = ["channel", "event_hour"]
    training = events[events.event_date < last_date - DAY]
    holdout = events[events.event_date == last_date - DAY]
    history_df = SILVER_EVENTS.read(spark, data_dir).where(
        F.col("event_date") <= last_date
    )
    predictions = (
        forecast.backtest(history_df).toArrow().to_pandas().set_index(group_keys)
    )

    assert len(predictions) == 72 and set(predictions.forecast_date) == {
        last_date - DAY
    }
    assert (
        predictions.actual_events
        == holdout.groupby(group_keys).size().reindex(predictions.index, fill_value=0)
    ).all()
    hourly_mean = (
        training.groupby(group_keys).size().reindex(predictions.index, fill_value=0)
        / training.event_date.nunique()
    )
    total_abs_error = (
        (predictions.predicted_events - predictions.actual_events).abs().sum()
    )
    assert (
        total_abs_error <= 1.1 * (hourly_mean - predictions.actual_events).abs().sum()
    )


def test_forecast_ignores_volume_spike_and_holdout_days(spark):
    daily_counts = [10, 10, 500, 10, 10, 77, 900]
    rows = [
        silver_row(event_ts=at(days=day))
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    forecast_df = forecast.backtest(
        create_df(
            spark,
            [*rows, silver_row(event_ts=at(days=5), channel="new")],
            schemas.SILVER,
        )
    )
    expected = [
        ("web", hour, *((77, 10.0) if hour == 12 else (0, 0.0))) for hour in range(24)
    ]
    assert (
        values(
            forecast_df, "channel", "event_hour", "actual_events", "predicted_events"
        )
        == expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_late_arrival_model_outperforms_store_late_rate_baseline(
    spark, request, caplog, tables
):
    data_dir = request.getfixturevalue(tables)
    events = read_silver_events(data_dir).assign(
        late=lambda df: df.processing_delay_sec >= 120
    )
    is_holdout = events.event_date >= events.event_date.max() - DAY
    with caplog.at_level(logging.INFO, "tillstream"):
        scored = (
            estimates.late_arrival_model(spark, data_dir)
            .toArrow()
            .to_pandas()
            .merge(events, on="event_id")
        )

    assert (
        sorted(scored.event_id) == sorted(events[is_holdout].event_id)
        and (scored.is_late == scored.late).all()
    )
    assert scored.late_probability.between(0, 1).all()
    training = events[~is_holdout]
    baseline_scores = scored.store_id.map(
        training.groupby("store_id").late.mean()
    ).fillna(training.late.mean())
    model_auc = roc_auc(scored.late_probability, scored.late)
    assert model_auc > roc_auc(baseline_scores, scored.late)
    assert caplog.records[-1].args[1]["roc_auc"] == pytest.approx(model_auc, abs=1e-3)


def test_unseen_stores_and_channels_fall_back_to_base_probability(spark):
    model = late_arrival.fit(
        create_df(
            spark, [silver_row(delay=delay) for delay in (1, 1, 1, 120)], schemas.SILVER
        )
    )
    unseen_df = create_df(
        spark,
        [silver_row(store_id=999, channel="kiosk", price=math.nan)],
        schemas.SILVER,
    )
    assert values(late_arrival.score(unseen_df, model), "late_probability") == [
        pytest.approx(0.3)
    ]


def test_scores_and_forecast_are_empty_without_training_data(spark):
    events_df = create_df(spark, [silver_row()], schemas.SILVER)
    assert late_arrival.score(events_df, late_arrival.fit(events_df.limit(0))).isEmpty()
    assert forecast.backtest(events_df).isEmpty()


def test_each_store_is_assigned_to_nearest_centroid(spark, data_dir):
    events = read_silver_events(data_dir)
    clusters = (
        estimates.store_traffic_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("store_id")
        .sort_index()
    )
    hourly_counts = pd.crosstab(events.store_id, events.event_hour).reindex(
        columns=range(24), fill_value=0
    )
    assert clusters.events_count.to_dict() == hourly_counts.sum(axis=1).to_dict()
    if clusters.empty:
        return
    profiles = hourly_counts.div(clusters.events_count, axis=0)
    centroids = profiles.groupby(clusters.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert clusters.cluster_no.drop_duplicates().tolist() == [0, 1, 2, 3]
    assert (clusters.peak_hour == hourly_counts.idxmax(axis=1)).all()
    assert np.allclose(
        clusters.distance, distances[range(len(clusters)), clusters.cluster_no]
    )
    assert np.allclose(clusters.distance, distances.min(axis=1))


def test_clusters_are_independent_of_input_partitioning(spark, sample_dir):
    events_df = SILVER_EVENTS.read(spark, sample_dir)
    expected_df, actual_df = (
        traffic_clusters.cluster_stores(df)
        for df in (events_df, events_df.repartition(7, "sku"))
    )
    assert values(expected_df, "store_id", "cluster_no") == values(
        actual_df, "store_id", "cluster_no"
    )


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    hours_by_store = {7: [0, 1], 5: [3], 9: [0, 0, 1, 1]}
    rows = [
        silver_row(event_ts=at(60 * hour), store_id=store)
        for store in hours_by_store
        for hour in hours_by_store[store]
    ]
    clusters_df = traffic_clusters.cluster_stores(
        create_df(spark, rows, schemas.SILVER)
    )
    assert values(clusters_df, *clusters_df.columns) == [
        (5, 1, 15, 0, 0.0),
        (7, 2, 12, 1, 0.0),
        (9, 4, 12, 1, 0.0),
    ]


def test_flags_injected_anomalies_but_not_recurring_daily_spike(spark):
    rng = random.Random(8)
    injected_anomalies = {
        at(10, days=1): "volume",
        at(20, days=2): "delay",
        at(30, days=3): "mobile_share",
        at(40, days=2): "volume",
    }
    rows = []
    for window_start in (
        at(minute, days=day) for day in range(5) for minute in range(60)
    ):
        baseline_count = rng.randint(36, 44) * (3 if window_start.minute < 5 else 1)
        for _ in range(
            {at(10, days=1): 200, at(40, days=2): 0}.get(window_start, baseline_count)
        ):
            channel = (
                "mobile"
                if injected_anomalies.get(window_start) == "mobile_share"
                else rng.choice(["web", "mobile", "store"])
            )
            delay = rng.randint(2, 12) * (
                9 if injected_anomalies.get(window_start) == "delay" else 1
            )
            rows.append(silver_row(event_ts=window_start, delay=delay, channel=channel))
    scores = records(
        anomalies.score_minutes(create_df(spark, rows, schemas.SILVER)).orderBy(
            F.desc("anomaly_score")
        )
    )
    assert len(scores) == 4 * 1440 + 60
    assert {
        row["window_start"]: row["main_signal"] for row in scores if row["is_anomaly"]
    } == injected_anomalies


def test_flags_normally_active_minutes_on_day_without_events(spark):
    rows = [
        silver_row(event_ts=at(minute, days=day))
        for day in (0, 1, 3, 4)
        for minute in range(5)
    ] * 30
    scores_df = anomalies.score_minutes(create_df(spark, rows, schemas.SILVER))
    assert scores_df.count() == 4 * 1440 + 5
    assert values(scores_df.where("is_anomaly"), "window_start") == [
        at(minute, days=2) for minute in range(5)
    ]


def test_outlier_timestamp_does_not_lower_volume_baseline(spark):
    rows = [
        silver_row(event_ts=at(minute, days=day))
        for day in range(4)
        for minute in range(5)
    ] * 20
    events_df = create_df(
        spark, [*rows, silver_row(event_ts=at(days=-40))], schemas.SILVER
    )
    active_minutes_df = anomalies.score_minutes(events_df).where("events_count = 20")
    assert (
        values(active_minutes_df, "expected_events", "is_anomaly")
        == [(20.0, False)] * 20
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.volume_forecast,
        estimates.late_arrival_model,
        estimates.minute_anomaly_scores,
    ],
)
def test_models_return_finite_values_on_edge_cases_and_no_rows_on_empty_input(
    spark, awkward_dir, empty_dir, query
):
    numeric_results = (
        query(spark, awkward_dir)
        .drop("typical_delay_sec")
        .toArrow()
        .to_pandas()
        .select_dtypes("number")
    )
    assert (
        len(numeric_results)
        and np.isfinite(numeric_results).all(axis=None)
        and (numeric_results >= 0).all(axis=None)
    )
    assert query(spark, empty_dir).isEmpty()
