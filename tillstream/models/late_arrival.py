"""Late-arrival probability model based on an event's channel and store.

The model is additive in log-odds: an intercept, a channel effect and a store effect. Each effect
compares the observed late rate with the rate expected without it, and is shrunk towards zero for small
samples. The model is fitted in closed form and held as a DataFrame, so it can be saved and joined.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.status import SLOW_DELAY_SEC
from tillstream.operators.histograms import DELAY
from tillstream.operators.skew import join_lookup
from tillstream.sources import writers
from tillstream.sources.workspace import materialize

# Pseudo-count used to smooth each channel or store rate towards its prior.
PRIOR_EVENTS = 40

# Scores are rounded to this many decimals during evaluation to bound the size of their histogram.
SCORE_DECIMALS = 5

# The intercept row has null channel and store_id; each effect row sets one of them.
_MODEL_SCHEMA = "channel string, store_id int, log_odds double"


def is_late() -> Column:
    return F.col(DELAY) >= SLOW_DELAY_SEC


def fit(silver: DataFrame) -> DataFrame:
    """Fit the model and return its coefficients, or an empty DataFrame if there are no events."""
    counts = materialize(
        silver.groupBy("store_id", "channel").agg(
            F.count("*").alias("events"), F.count_if(is_late()).alias("late")
        )
    )
    total_events, late_events = counts.agg(F.sum("events"), F.sum("late")).first()
    if not total_events:
        return counts.select("channel", "store_id", F.lit(0.0).alias("log_odds"))
    base_rate = F.lit((late_events + 0.5) / (total_events + 1))
    channel_rates = counts.groupBy("channel").agg(
        _smoothed_rate(base_rate).alias("rate")
    )
    expected_rate = F.sum(F.col("rate") * F.col("events")) / F.sum("events")
    terms = [
        silver.sparkSession.range(1).select(_logit(base_rate).alias("log_odds")),
        channel_rates.select(
            "channel", (_logit(F.col("rate")) - _logit(base_rate)).alias("log_odds")
        ),
        counts.join(channel_rates, "channel")
        .groupBy("store_id")
        .agg(
            (_logit(_smoothed_rate(expected_rate)) - _logit(expected_rate)).alias(
                "log_odds"
            )
        ),
    ]
    return reduce(
        lambda model, term: model.unionByName(term, allowMissingColumns=True), terms
    )


def save(model: DataFrame, path: str) -> None:
    writers.create(model, path)


def load(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MODEL_SCHEMA).parquet(path)


def score(events: DataFrame, model: DataFrame) -> DataFrame:
    """Add `late_probability`. Unseen stores and channels have zero effect; an empty model returns no rows."""
    intercept = (
        model.where(F.isnull("channel") & F.isnull("store_id"))
        .select("log_odds")
        .scalar()
    )
    scored = events.withColumn("_log_odds", intercept).where(
        F.col("_log_odds").isNotNull()
    )
    for feature in ("channel", "store_id"):
        effects = model.select(feature, F.col("log_odds").alias("_effect")).dropna()
        log_odds = F.col("_log_odds") + F.zeroifnull("_effect")
        scored = (
            join_lookup(scored, effects, [feature], "left")
            .withColumn("_log_odds", log_odds)
            .drop("_effect")
        )
    return scored.select(
        *events.columns,
        (1 / (1 + F.exp(-F.col("_log_odds")))).alias("late_probability")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the event count, late share, Brier score and ROC AUC (ties count as 0.5)."""
    error = F.col("late_probability") - is_late().cast("double")
    score_bins = scored.groupBy(
        F.round("late_probability", SCORE_DECIMALS).alias("level")
    ).agg(
        F.count_if(is_late()).alias("late"),
        F.count_if(~is_late()).alias("timely"),
        F.sum(error * error).alias("loss"),
    )
    positives = F.sum("late")
    negatives = F.sum("timely")
    negatives_below = (
        F.sum("timely").over(Window.orderBy("level")) - F.col("timely") / 2
    )
    return score_bins.withColumn("outranked", negatives_below).agg(
        F.zeroifnull(positives + negatives).alias("events"),
        (positives / (positives + negatives)).alias("late_share"),
        (F.sum("loss") / (positives + negatives)).alias("brier_score"),
        F.try_divide(
            F.sum(F.col("late") * F.col("outranked")),
            positives.cast("double") * negatives,
        ).alias("roc_auc"),
    )


def _smoothed_rate(prior: Column) -> Column:
    return (F.sum("late") + PRIOR_EVENTS * prior) / (F.sum("events") + PRIOR_EVENTS)


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
