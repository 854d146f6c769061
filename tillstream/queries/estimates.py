"""Sketch and model queries. Results are tested against error bounds rather than reference SQL."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.models import (
    anomalies,
    delay_baseline,
    forecast,
    late_arrival,
    traffic_clusters,
)
from tillstream.operators import sketches
from tillstream.queries.inputs import BRONZE_EVENTS, SILVER_EVENTS, DataDir
from tillstream.sources import writers
from tillstream.sources.tables import read_table
from tillstream.sources.workspace import allocate_scratch_dir

logger = logging.getLogger(__name__)


def _write_and_read_back(sketches_df: DataFrame) -> DataFrame:
    spark = sketches_df.sparkSession
    path = allocate_scratch_dir(spark, "summaries")
    writers.create(sketches_df, path)
    return read_table(spark, path, sketches_df.schema)


def latency_percentile_rollup_approx(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """Estimate daily and overall delay percentiles from stored hourly sketches, since percentiles are not additive."""
    return sketches.delay_percentiles(
        _write_and_read_back(
            sketches.hourly_delay_sketches(SILVER_EVENTS.read(spark, data_dir))
        )
    )


def distinct_events_approx(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate daily and cumulative distinct event IDs by ingest date.

    Uses stored daily sketches as a cheap way to monitor duplicates.
    """
    return sketches.distinct_ids_by_date(
        _write_and_read_back(
            sketches.daily_id_sketches(BRONZE_EVENTS.read(spark, data_dir))
        )
    )


def frequent_skus_approx(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the SKUs that account for roughly 1% or more of a day's events, using bounded memory."""
    return sketches.frequent_skus(SILVER_EVENTS.read(spark, data_dir))


def store_delay_baseline(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each store's baseline delay with all outliers removed, for setting per-store alert thresholds."""
    return delay_baseline.compute_delay_baselines(SILVER_EVENTS.read(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Forecast hourly volume per channel for the last complete day from prior days, and return it with the actuals."""
    return forecast.backtest(SILVER_EVENTS.read(spark, data_dir))


def late_arrival_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict late-arrival probability for events on the last two dates with a saved model fit on earlier dates."""
    events_df = SILVER_EVENTS.read(spark, data_dir)
    model_path = allocate_scratch_dir(spark, "late-arrival-model")
    holdout_start_date = events_df.agg(F.date_sub(F.max("event_date"), 1)).first()[0]
    is_holdout = F.col("event_date") >= F.lit(holdout_start_date)
    late_arrival.save(late_arrival.fit(events_df.where(~is_holdout)), model_path)
    scored_df = late_arrival.score(
        events_df.where(is_holdout), late_arrival.load(spark, model_path)
    )
    logger.info(
        "quality of the model %s: %s",
        model_path,
        late_arrival.evaluate(scored_df).first().asDict(),
    )
    return scored_df.select(
        "event_id", late_arrival.is_late().alias("is_late"), "late_probability"
    )


def store_traffic_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group stores into four clusters by daily traffic pattern, so low-traffic hours are not mistaken for outages."""
    return traffic_clusters.cluster_stores(SILVER_EVENTS.read(spark, data_dir))


def minute_anomaly_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each minute's volume, delay and channel mix for its time of day, and report the most anomalous feature."""
    return anomalies.score_minutes(SILVER_EVENTS.read(spark, data_dir))
