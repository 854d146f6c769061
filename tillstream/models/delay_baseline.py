"""Per-store delay baselines computed by sigma clipping.

Delays more than three standard deviations from the mean are removed iteratively until convergence.
Clipping runs on histograms with integer arithmetic, so a delay exactly on the boundary is retained.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.histograms import DELAY, FREQUENCY, delay_histogram
from tillstream.operators.skew import join_lookup
from tillstream.sources.workspace import materialize

# Pickle this module's UDFs by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLIP_SIGMAS = 3

# Maximum number of distinct delays per store to clip in a single task.
MAX_ROWS_PER_TASK = 500_000

_BASELINE_SCHEMA = "store_id int, kept_events long, mean_delay_sec double, stddev_delay_sec double, max_kept_sec long"


def compute_delay_baselines(
    silver: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the count, mean, population standard deviation and maximum of each store's delays after clipping."""
    histogram = materialize(delay_histogram(silver, ["store_id"]))
    store_stats = histogram.groupBy("store_id").agg(
        F.sum(FREQUENCY).alias("events_count"),
        (F.count("*") > max_rows_per_task).alias("is_wide"),
    )
    if store_stats.where("is_wide").isEmpty():
        baselines = _clip_in_tasks(histogram)
    else:
        flagged = join_lookup(
            histogram, store_stats.select("store_id", "is_wide"), ["store_id"]
        )
        baselines = _clip_in_tasks(flagged.where("NOT is_wide")).union(
            _clip_distributed(flagged.where("is_wide"))
        )
    return store_stats.select("store_id", "events_count").join(baselines, "store_id")


def compute_clip_bounds(
    count: int, total: int, squares: int
) -> tuple[int, int, float, float]:
    """Return inclusive lower and upper bounds, mean and standard deviation from a count, sum and sum of squares."""
    scaled_variance = count * squares - total**2
    margin = math.isqrt(CLIP_SIGMAS**2 * scaled_variance)
    return (
        -((margin - total) // count),
        (total + margin) // count,
        total / count,
        math.sqrt(scaled_variance) / count,
    )


def _clip_in_tasks(histogram: DataFrame) -> DataFrame:
    return histogram.groupBy("store_id").applyInArrow(_clip_one_store, _BASELINE_SCHEMA)


def _clip_one_store(histogram: pa.Table) -> pa.Table:
    sorted_histogram = histogram.sort_by(DELAY)
    delays = sorted_histogram[DELAY].to_numpy()
    exact_delays = delays.astype(object)
    frequencies = sorted_histogram[FREQUENCY].to_numpy().astype(object)
    prefix_sums = [
        np.insert(np.cumsum(frequencies * exact_delays**power), 0, 0)
        for power in range(3)
    ]
    start, stop = 0, len(delays)
    while True:
        count, total, squares = (sums[stop] - sums[start] for sums in prefix_sums)
        low, high, mean, stddev = compute_clip_bounds(count, total, squares)
        if low <= int(delays[start]) and int(delays[stop - 1]) <= high:
            break
        start = max(start, np.searchsorted(delays, low, "left"))
        stop = min(stop, np.searchsorted(delays, high, "right"))
    return pa.table(
        {
            "store_id": sorted_histogram["store_id"].slice(0, 1),
            "kept_events": [count],
            "mean_delay_sec": [mean],
            "stddev_delay_sec": [stddev],
            "max_kept_sec": delays[stop - 1 : stop],
        }
    )


def _clip_distributed(histogram: DataFrame) -> DataFrame:
    """Sigma-clip histograms too large for a single task, using one distributed aggregation per iteration."""
    delay = F.col(DELAY).cast("decimal(12, 0)")
    frequency = F.col(FREQUENCY)
    sums = [
        F.sum(frequency),
        F.sum(delay * frequency),
        F.sum(delay * delay * frequency),
    ]
    clip_bounds_udf = F.arrow_udf(
        _compute_store_clip_bounds, "low long, high long, mean double, deviation double"
    )
    while True:
        store_stats = materialize(
            histogram.groupBy("store_id")
            .agg(
                F.sum(frequency).alias("kept"),
                F.min(DELAY).alias("min"),
                F.max(DELAY).alias("max"),
                clip_bounds_udf(*sums).alias("fences"),
            )
            .select("store_id", "kept", "min", "max", "fences.*")
        )
        if store_stats.where("min < low OR max > high").isEmpty():
            return store_stats.select("store_id", "kept", "mean", "deviation", "max")
        inliers = join_lookup(histogram, store_stats, ["store_id"]).where(
            F.col(DELAY).between(F.col("low"), F.col("high"))
        )
        histogram = materialize(inliers.select("store_id", DELAY, FREQUENCY))


def _compute_store_clip_bounds(
    counts: pa.Array, totals: pa.Array, squares: pa.Array
) -> pa.Array:
    """Compute exact clip bounds in Python, since the intermediate products can exceed Spark's decimal precision."""
    sums = zip(*(map(int, column.to_pylist()) for column in (counts, totals, squares)))
    result_type = pa.struct(
        {
            "low": pa.int64(),
            "high": pa.int64(),
            "mean": pa.float64(),
            "deviation": pa.float64(),
        }
    )
    return pa.array(
        [compute_clip_bounds(*store_sums) for store_sums in sums], result_type
    )
