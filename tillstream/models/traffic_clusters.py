"""K-means clustering of stores by traffic profile (the share of their events in each hour of the day)."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillstream.errors import VerificationError
from tillstream.sources.workspace import materialize

HOURS = range(24)
PROFILES_PER_TASK = 50_000
SEEDS = range(1, 21)


def cluster_stores(silver: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each store's peak hour, cluster and distance to the cluster centroid.

    Clusters are non-empty and numbered in order of their minimum store ID. If there are at most
    `num_clusters` distinct profiles, each profile forms its own cluster.
    """
    stores = materialize(_build_hourly_profiles(silver))
    profiles = stores.groupBy("profile").agg(
        F.count("*").cast("double").alias("stores")
    )
    num_profiles = profiles.count()
    if num_profiles <= num_clusters:
        labelled = stores.withColumn("label", F.col("profile"))
        return _with_cluster_and_distance(labelled, _compute_centroids(labelled))

    # K-means initialization samples rows by position, so partitioning and row order must be deterministic.
    partitioned = profiles.repartition(
        math.ceil(num_profiles / PROFILES_PER_TASK), "profile"
    ).sortWithinPartitions("profile")
    points = materialize(partitioned)
    for seed in SEEDS:
        kmeans = KMeans(
            featuresCol="profile",
            weightCol="stores",
            predictionCol="label",
            k=num_clusters,
            seed=seed,
        )
        labelled = kmeans.setMaxIter(500).setTol(1e-9).fit(points).transform(stores)
        if len(centroids := _compute_centroids(labelled)) == num_clusters:
            return _with_cluster_and_distance(labelled, centroids)
    raise VerificationError(
        f"k-means left a cluster empty from each of {len(SEEDS)} starts"
    )


def _build_hourly_profiles(silver: DataFrame) -> DataFrame:
    store_counts = silver.groupBy("store_id").agg(
        F.count("*").alias("events_count"),
        F.array([F.count_if(F.col("event_hour") == hour) for hour in HOURS]).alias(
            "hourly"
        ),
    )
    return store_counts.select(
        "store_id",
        "events_count",
        (F.array_position("hourly", F.array_max("hourly")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.transform(
            "hourly",
            lambda count: F.coalesce(count / F.col("events_count"), F.lit(0.0)),
        ).alias("profile"),
    )


def _compute_centroids(labelled: DataFrame) -> list[Row]:
    """Collect one centroid row per cluster, sorted by minimum store ID."""
    centroid = F.array([F.avg(F.col("profile")[hour]) for hour in HOURS])
    clusters = labelled.groupBy("label").agg(
        F.min("store_id").alias("least_store"), centroid.alias("centre")
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.least_store)


def _with_cluster_and_distance(labelled: DataFrame, centroids: list[Row]) -> DataFrame:
    labels = F.array([F.lit(cluster.label) for cluster in centroids])
    cluster_index = (F.array_position(labels, F.col("label")) - 1).cast("int")
    centroid = F.array([F.lit(cluster.centre) for cluster in centroids]).cast(
        "array<array<double>>"
    )[cluster_index]
    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return labelled.withColumns(
        {"cluster_no": cluster_index, "distance": distance}
    ).drop("profile", "label")
