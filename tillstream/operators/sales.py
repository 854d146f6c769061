"""Sales metrics computed from Silver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_finite


def revenue_with_subtotals(silver: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue at the channel, store, day and total levels.

    An event without a finite price adds no revenue and is counted as unpriced. Subtotals are rolled up
    from the finest grain, so that each event is aggregated once rather than once per level.
    """
    group_cols = ["event_date", "store_id", "channel"]
    has_price = is_finite(F.col("price"))
    aggregates = {
        "events_count": F.count("*"),
        "units": F.sum("qty"),
        "revenue": F.sum(
            F.when(has_price, F.col("qty") * F.col("price")).otherwise(0.0)
        ),
        "unpriced_events": F.count_if(~has_price),
    }
    level = F.lit(["channel", "store", "day", "total"])[F.bit_count(F.grouping_id())]
    return (
        silver.groupBy(group_cols)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .rollup(group_cols)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in aggregates))
        .select("level", *group_cols, *aggregates)
    )


def weekly_best_sellers(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` SKUs by units sold per store and week (from Monday), breaking ties by ascending SKU."""
    week_start = F.date_sub("event_date", F.weekday("event_date"))
    rank_window = Window.partitionBy("week_start", "store_id").orderBy(
        F.desc("units"), "sku"
    )
    return (
        silver.groupBy(week_start.alias("week_start"), "store_id", "sku")
        .agg(F.sum("qty").alias("units"), F.count("*").alias("events_count"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("week_start", "store_id", "place", "sku", "units", "events_count")
    )
