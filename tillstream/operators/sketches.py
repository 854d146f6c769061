"""Bounded-size sketches that can be stored and merged to approximate non-additive metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.instants import utc_date
from tillstream.operators.histograms import DELAY

# A KLL sketch of this size takes about 100 KB and has a rank error of about 0.1%.
DELAY_SKETCH_SIZE = 4096

# A HyperLogLog sketch of 2**17 registers takes 128 KB and has a standard error of 0.3%.
ID_SKETCH_BITS = 17


def hourly_delay_sketches(silver: DataFrame) -> DataFrame:
    """Build one quantile sketch of the delays per event date and hour."""
    return silver.groupBy("event_date", "event_hour").agg(
        F.count("*").alias("events_count"),
        F.kll_sketch_agg_bigint(DELAY, DELAY_SKETCH_SIZE).alias("sketch"),
    )


def delay_percentiles(
    sketches: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate daily and overall delay percentiles by merging the hourly sketches."""
    merged = sketches.rollup("event_date").agg(
        F.when(F.grouping("event_date") == 1, "total").otherwise("day").alias("level"),
        F.sum("events_count").alias("events_count"),
        F.kll_merge_agg_bigint("sketch", DELAY_SKETCH_SIZE).alias("sketch"),
    )
    estimates = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}_delay_sec"
        )
        for percentile in percentiles
    ]
    return merged.select("level", "event_date", "events_count", *estimates)


def daily_id_sketches(bronze: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of event IDs per ingest date. IDs are hashed so that empty ones are not skipped."""
    return (
        bronze.where(F.col("event_id").isNotNull())
        .groupBy(utc_date("_ingest_ts").alias("ingest_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("event_id"), ID_SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_ids_by_date(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct ID counts from the daily sketches (one row per date)."""
    cumulative_window = Window.orderBy("ingest_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "ingest_date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("distinct_ids"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_ids_to_date"
        ),
    )


def distinct_ids_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the row count and estimated distinct ID count for an inclusive date range, from the daily sketches."""
    return sketches.where(F.col("ingest_date").between(start_date, end_date)).agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_ids"),
    )


def frequent_skus(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every SKU with at least `min_share` of a date's events, and none with less than half that share.

    The frequent-items sketch tracks 40 / `min_share` SKUs, which keeps its error below a tenth of `min_share`.
    """
    top_skus = F.call_function(
        "approx_top_k",
        F.col("sku"),
        F.lit(round(2 / min_share)),
        F.lit(round(40 / min_share)),
    )
    return (
        silver.groupBy("event_date")
        .agg(top_skus.alias("top"), F.count("*").alias("day_events"))
        .select(
            "event_date", F.inline("top").alias("sku", "estimated_events"), "day_events"
        )
        .where(F.col("estimated_events") >= 0.75 * min_share * F.col("day_events"))
    )
