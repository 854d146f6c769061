"""Hourly volume forecasts per channel, based on daily seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.sources.workspace import materialize

# Weight trimmed from each hour's highest and lowest count per day of history after the first, capped at 1 in total.
TRIM_PER_DAY = 0.25


def hourly_counts(silver: DataFrame) -> DataFrame:
    return materialize(
        silver.groupBy("channel", "event_date", "event_hour").agg(
            F.count("*").alias("events")
        )
    )


def fit_daily_pattern(counts: DataFrame) -> DataFrame:
    """Estimate `predicted_events` for each channel and all 24 hours of a typical day from `hourly_counts`.

    Each hourly estimate is a trimmed mean across days, making it robust to a flash sale or an outage. It
    is then shrunk by at most one standard error towards the profile pooled across channels. This
    stabilizes low-volume hours with little effect on well-sampled ones.
    """
    num_days = counts.select(F.count_distinct("event_date")).scalar()
    trim_weight = F.least(F.lit(1.0), (F.col("days") - 1) * TRIM_PER_DAY)
    min_count = F.when(F.col("days_seen") == F.col("days"), F.col("least")).otherwise(0)
    hourly_stats = counts.groupBy("channel", "event_hour").agg(
        F.sum("events").alias("total"),
        F.min("events").alias("least"),
        F.max("events").alias("most"),
        F.count("*").alias("days_seen"),
    )
    channel_hours = (
        counts.select("channel")
        .distinct()
        .withColumn("event_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(hourly_stats, ["channel", "event_hour"], "left")
        .withColumn("days", num_days)
        .withColumn(
            "kept",
            F.zeroifnull(F.col("total") - trim_weight * (F.col("most") + min_count)),
        )
        .withColumn(
            "all_channels", F.sum("kept").over(Window.partitionBy("event_hour"))
        )
    )
    by_channel = Window.partitionBy("channel")
    effective_days = F.col("days") - 2 * trim_weight
    channel_share = F.zeroifnull(
        F.try_divide(
            F.sum("kept").over(by_channel), F.sum("all_channels").over(by_channel)
        )
    )
    trimmed_mean = F.col("kept") / effective_days
    pooled_mean = channel_share * F.col("all_channels") / effective_days
    standard_error = F.sqrt((trimmed_mean + 1) / effective_days)
    predicted = F.least(
        F.greatest(pooled_mean, trimmed_mean - standard_error),
        trimmed_mean + standard_error,
    )
    return channel_hours.select(
        "channel", "event_hour", predicted.alias("predicted_events")
    )


def backtest(silver: DataFrame) -> DataFrame:
    """Forecast the last complete day from the preceding days and return predicted and actual counts."""
    counts = hourly_counts(silver)
    forecast_date = counts.select(F.date_sub(F.max("event_date"), 1)).scalar()
    actual = counts.where(F.col("event_date") == forecast_date)
    return (
        fit_daily_pattern(counts.where(F.col("event_date") < forecast_date))
        .join(actual, ["channel", "event_hour"], "left")
        .select(
            "channel",
            "event_hour",
            forecast_date.alias("forecast_date"),
            F.zeroifnull("events").alias("actual_events"),
            "predicted_events",
        )
    )
