"""Exact delay statistics computed from histograms.

Delays are whole seconds, so map-side aggregation reduces a group of any size to one count per distinct
delay. Means and percentiles computed from those counts are exact and do not require sorting raw events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

DELAY = "processing_delay_sec"
FREQUENCY = "frequency"


def delay_histogram(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and delay, with the event count in `FREQUENCY`."""
    return events.groupBy(*keys, DELAY).agg(F.count("*").alias(FREQUENCY))


def group_histogram(histogram: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Add the cumulative and total counts that `percentile` requires, then group the histogram by `keys`."""
    by_delay = Window.partitionBy(*keys).orderBy(DELAY)
    running_frame = by_delay.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = by_delay.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "_rank": F.sum(FREQUENCY).over(running_frame),
            "_size": F.sum(FREQUENCY).over(full_frame),
        }
    )
    return ranked.groupBy(*keys)


def group_delays(events: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Build a delay histogram and group it for use with this module's aggregate functions."""
    return group_histogram(delay_histogram(events, keys), keys)


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile, the ceil(percent / 100 * n)-th smallest delay, using integer arithmetic."""
    return F.min(F.when(F.col("_rank") * 100 >= F.col("_size") * percent, F.col(DELAY)))


def event_count(condition: Column | None = None) -> Column:
    """Count the events in a group, optionally only those matching `condition`."""
    return F.sum(
        FREQUENCY
        if condition is None
        else F.when(condition, F.col(FREQUENCY)).otherwise(0)
    )


def mean_delay() -> Column:
    return F.sum(F.col(DELAY).cast("double") * F.col(FREQUENCY)) / F.sum(FREQUENCY)
