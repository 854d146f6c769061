"""Test the distributed operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import at, create_df, get_physical_plan, silver_row, values
from tests.compare import assert_same_rows, run_sql
from tillstream import schemas
from tillstream.operators import skew
from tillstream.operators.components import connected_components
from tillstream.operators.feed_pairs import find_hot_keys, join_feeds
from tillstream.operators.gold import aggregate_all_metrics
from tillstream.operators.histograms import group_delays, percentile
from tillstream.operators.running import running_max, running_sum
from tillstream.operators.windows import generate_minute_spine
from tillstream.queries.inputs import RAW_LINES, TOPIC_RECORDS
from tillstream.queries.monitoring import FEED_MATCH_STREAM_SQL
from tillstream.session import temporary_options


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


@pytest.mark.parametrize("levels", [1, 2])
def test_running_aggregates_handle_block_boundaries_and_ties(spark, levels):
    rng = random.Random(4)
    points = [
        (rng.choice("ab"), rng.randint(-60, 60), rng.randint(-9, 9) + i)
        for i in range(150)
    ]
    df = table(spark, points, "series", "position", "value")

    sums_df = running_sum(
        df, "value", "position", "total", block_size=7, by=["series"], levels=levels
    )
    expected = [
        (s, p, sum(v for t, q, v in points if t == s and q <= p)) for s, p, _ in points
    ]
    assert values(sums_df, "series", "position", "total") == sorted(expected)

    maxima_df = running_max(
        df,
        "value",
        "position",
        "before",
        block_size=7,
        strictly_before=True,
        levels=levels,
    )
    expected = [
        (p, max((v for _, q, v in points if q < p), default=None)) for _, p, _ in points
    ]
    assert Counter(values(maxima_df, "position", "before")) == Counter(expected)


def test_percentiles_use_nearest_rank_for_every_group_size(spark):
    rng = random.Random(5)
    groups = {
        size: sorted(rng.randint(-20, 400) for _ in range(size))
        for size in range(1, 202)
    }
    df = table(
        spark,
        [(size, d) for size, delays in groups.items() for d in delays],
        "size",
        "processing_delay_sec",
    )
    percents = (50, 90, 95, 99)
    actual_df = (
        group_delays(df, ["size"])
        .agg(*map(percentile, percents))
        .toDF("size", *map(str, percents))
    )
    expected = [
        (n, *(delays[math.ceil(Fraction(p * n, 100)) - 1] for p in percents))
        for n, delays in groups.items()
    ]
    assert values(actual_df, *actual_df.columns) == expected


def test_supports_custom_window_duration(spark):
    events_df = create_df(
        spark,
        [silver_row(str(m), at(m)) for m in (0, 14.99, 15, 44)],
        schemas.SILVER_CORE,
    )
    metrics_df = aggregate_all_metrics(events_df, timedelta(minutes=15))
    expected = [(at(0), at(15), 2), (at(15), at(30), 1), (at(30), at(45), 1)]
    assert values(metrics_df, "window_start", "window_end", "events_count") == expected


@pytest.mark.parametrize(
    ("first", "last"), [(5, 5), (6, 5), (-3, 1437), (0, 1440), (7, 4000)]
)
def test_minute_spine_contains_each_minute_once(spark, first, last):
    bounds_df = table(spark, [(first, last)], "first_minute", "last_minute")
    assert values(generate_minute_spine(bounds_df), "minute") == list(
        range(first, last + 1)
    )


def test_except_all_returns_multiset_difference_and_distributes_duplicates(spark):
    new = Counter(
        {
            ("a", 1.0): 3,
            (None, None): 2,
            ("b", 2.0): 1,
            ("hot", 0.5): 9 * skew.COPIES_PER_CHUNK + 8,
        }
    )
    stored = Counter(
        {("a", 1.0): 1, (None, None): 1, ("b", 2.0): 4, ("c", 1.0): 1, ("hot", 0.5): 7}
    )
    diff_df = skew.except_all(
        *(table(spark, list(rows.elements()), "key", "price") for rows in (new, stored))
    )
    actual = values(
        diff_df.withColumn("task", F.spark_partition_id()), "key", "price", "task"
    )
    assert Counter(row[:2] for row in actual) == new - stored
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 2


@pytest.mark.parametrize(("limit", "is_shuffled"), [(3, False), (2, True)])
def test_join_lookup_broadcasts_only_within_limit(spark, limit, is_shuffled):
    lookup_df = table(spark, [(0, 10), (1, 11), (9, 19)], "id", "found")
    with temporary_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skew.join_lookup(
            spark.range(3), lookup_df, ["id"], broadcast_limit=limit
        )
        assert ("SortMergeJoin" in get_physical_plan(joined_df)) == is_shuffled
    assert values(joined_df, "id", "found") == [(0, 10), (1, 11)]


def test_shuffled_lookup_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(30_000).select(
        "id", F.greatest(F.lit(0), F.col("id") - 20_000).alias("key")
    )
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_options(spark, no_aqe_or_broadcast):
        joined_df = skew.join_lookup(
            df, spark.range(10_000).toDF("key"), ["key"], broadcast_limit=0
        )
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_shuffled_lookup_join_distributes_exact_duplicates_across_partitions(spark):
    df = spark.range(0, 32_000, numPartitions=32).select(
        F.greatest(F.lit(0), F.col("id") - 31_000).alias("key")
    )
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_options(spark, no_aqe_or_broadcast):
        joined_df = skew.join_lookup(
            df, spark.range(1000).toDF("key"), ["key"], broadcast_limit=0
        )
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) < 10_000


@pytest.mark.parametrize(
    ("words", "most_passing"),
    [(skew.BLOOM_FILTER_WORDS, 1000), (200, 1400), (1, 20_000)],
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_passing):
    matched_ids = values(
        spark.range(20_000).transform(skew.key_filter(spark.range(1000), "id", words)),
        "id",
    )
    assert matched_ids[:1000] == list(range(1000)) and len(matched_ids) <= most_passing


def compute_reference_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    labels = {}
    for start in sorted(neighbours):
        frontier = {start} - labels.keys()
        while frontier:
            labels |= dict.fromkeys(frontier, start)
            frontier = (
                set().union(*(neighbours[node] for node in frontier)) - labels.keys()
            )
    return sorted(labels.items())


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(6)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [(node, node + 1) for node in range(130)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2999, leaf) for leaf in range(2000, 2500)]
    edges += [tuple(rng.sample(range(3000, 3300), 2)) for _ in range(200)]
    edges_df = table(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "high", "low"
    )
    assert values(
        connected_components(edges_df), "node", "component"
    ) == compute_reference_components(edges)


def test_splitting_hot_keys_preserves_feed_join_results(spark, awkward_dir):
    lines_df = RAW_LINES.read(spark, awkward_dir)
    records_df = TOPIC_RECORDS.read(spark, awkward_dir).distinct()
    hot_keys = find_hot_keys(lines_df, records_df)
    assert len(hot_keys.in_lines) == 1 and hot_keys.in_records == hot_keys.in_lines
    expected = run_sql(awkward_dir, FEED_MATCH_STREAM_SQL)
    assert_same_rows(join_feeds(lines_df, records_df, hot_keys).toArrow(), expected)
    assert_same_rows(join_feeds(lines_df, records_df).toArrow(), expected)
