"""Per-minute anomaly scoring based on volume, delay and channel mix.

Each signal is first compared with its time-of-day baseline and scaled by its sampling noise, so
recurring promotions and low overnight traffic are not flagged. The score is the Mahalanobis distance
of those residuals, which also detects rare combinations of individually plausible values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.instants import MINUTES_PER_DAY, period_index, period_start
from tillstream.functions.status import SLOW_DELAY_SEC
from tillstream.operators.histograms import DELAY
from tillstream.operators.windows import generate_minute_spine
from tillstream.sources.workspace import materialize

SLOT_MINUTES = 5
SIGNALS = ("volume", "delay", "slow_share", "web_share", "mobile_share")

# With five normally distributed signals, about 1 in 10,000 minutes exceeds this distance by chance.
ANOMALY_THRESHOLD = 5.07


@dataclass(frozen=True)
class _WhiteningTransform:
    """Mean vector and projection axes that decorrelate the residuals and scale them to unit variance."""

    centre: np.ndarray
    axes: np.ndarray

    def distance(self) -> Column:
        offsets = [
            F.col(signal) - float(mean) for signal, mean in zip(SIGNALS, self.centre)
        ]
        return F.sqrt(
            sum((F.pow(_dot(offsets, axis), 2) for axis in self.axes), F.lit(0.0))
        )


def score_minutes(silver: DataFrame) -> DataFrame:
    """Return an anomaly score for every minute from the first event to the last, including empty minutes and days.

    The mean and covariance are fitted on non-empty minutes, then refitted without the first-pass
    anomalies so that a large incident does not mask smaller ones.
    """
    residuals = materialize(
        _compute_residuals(materialize(_aggregate_by_minute(silver)))
    )
    observed = residuals.where(F.col("events") > 0)
    score = _fit_whitening(
        observed.where(_fit_whitening(observed).distance() <= ANOMALY_THRESHOLD)
    ).distance()
    top_signal = F.greatest(
        *(
            F.struct(F.abs(name).alias("size"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    return residuals.withColumn("anomaly_score", score).select(
        period_start(F.col("minute")).alias("window_start"),
        F.col("events").alias("events_count"),
        F.col("usual_events").alias("expected_events"),
        F.expm1("log_delay").alias("typical_delay_sec"),
        "anomaly_score",
        top_signal["name"].alias("main_signal"),
        (F.col("anomaly_score") > ANOMALY_THRESHOLD).alias("is_anomaly"),
    )


def _aggregate_by_minute(silver: DataFrame) -> DataFrame:
    return silver.groupBy(period_index("event_ts").alias("minute")).agg(
        F.count("*").alias("events"),
        F.avg(F.log1p(F.greatest(DELAY, F.lit(0)))).alias("log_delay"),
        F.count_if(F.col(DELAY) >= SLOW_DELAY_SEC).alias("slow"),
        *(
            F.count_if(F.col("channel") == channel).alias(channel)
            for channel in ("web", "mobile")
        ),
    )


def _compute_residuals(minute_stats: DataFrame) -> DataFrame:
    """Compute per-minute residuals of `SIGNALS` against time-of-day baselines. Empty minutes deviate only in volume.

    Empty days are scored but excluded from the baselines, since a clock reset can create a gap of several years.
    """
    categories = ("slow", "web", "mobile")
    timeline = (
        generate_minute_spine(
            minute_stats.agg(
                F.min("minute").alias("first_minute"),
                F.max("minute").alias("last_minute"),
            )
        )
        .join(minute_stats, "minute", "left")
        .fillna(0, ["events", *categories])
        .withColumn(
            "slot", F.floor(F.pmod("minute", F.lit(MINUTES_PER_DAY)) / SLOT_MINUTES)
        )
        .withColumn("day", F.floor(F.col("minute") / MINUTES_PER_DAY))
    )
    days_with_events = minute_stats.select(
        F.floor(F.col("minute") / MINUTES_PER_DAY).alias("day")
    ).distinct()
    baselines = (
        timeline.join(days_with_events, "day")
        .groupBy("slot")
        .agg(
            F.median("events").alias("usual_events"),
            F.median("log_delay").alias("usual_log_delay"),
            *(
                ((F.sum(category) + 1) / (F.sum("events") + 2)).alias(
                    f"usual_{category}"
                )
                for category in categories
            ),
        )
    )
    events = F.col("events")

    def share_residual(category: str) -> Column:
        base_rate = F.col(f"usual_{category}")
        return F.zeroifnull(
            F.try_divide(
                F.col(category) - events * base_rate,
                F.sqrt(events * base_rate * (1 - base_rate)),
            )
        )

    return timeline.join(baselines, "slot").select(
        "minute",
        "events",
        "usual_events",
        "log_delay",
        (2 * (F.sqrt(events + 3 / 8) - F.sqrt(F.col("usual_events") + 3 / 8))).alias(
            "volume"
        ),
        F.zeroifnull(
            (F.col("log_delay") - F.col("usual_log_delay")) * F.sqrt(events)
        ).alias("delay"),
        *(
            share_residual(category).alias(f"{category}_share")
            for category in categories
        ),
    )


def _fit_whitening(residuals: DataFrame) -> _WhiteningTransform:
    """Fit a whitening transform, flooring each axis's standard deviation at a tenth of the sampling noise."""
    pairs = combinations_with_replacement(SIGNALS, 2)
    moments = residuals.agg(
        *map(F.avg, SIGNALS), *(F.covar_pop(*pair) for pair in pairs)
    ).first()
    values = np.nan_to_num(np.array(moments, dtype=float))
    covariance = np.zeros((len(SIGNALS), len(SIGNALS)))
    covariance[np.triu_indices(len(SIGNALS))] = values[len(SIGNALS) :]
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    return _WhiteningTransform(
        values[: len(SIGNALS)],
        (eigenvectors / np.sqrt(np.maximum(eigenvalues, 0.01))).T,
    )


def _dot(columns: Sequence[Column], weights: np.ndarray) -> Column:
    return sum(column * float(weight) for column, weight in zip(columns, weights))
