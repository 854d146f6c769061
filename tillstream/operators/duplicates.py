"""Reports on duplicate events in Bronze."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.instants import MINUTE, to_micros
from tillstream.operators.components import connected_components
from tillstream.operators.lateness import CANDIDATE_LIMITS_MINUTES
from tillstream.operators.silver import valid_rows
from tillstream.operators.skew import find_duplicate_candidates, with_group_totals
from tillstream.sources.workspace import materialize


def find_duplicate_ids(bronze: DataFrame) -> DataFrame:
    """Find IDs with multiple rows, valid or not, labelled `redelivery` if the content matches, else `conflict`."""
    return (
        find_duplicate_candidates(
            bronze.where(F.col("event_id").isNotNull()), ["event_id"]
        )
        .groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*schemas.CONTENT_COLUMNS)).alias("variants"),
            F.count_distinct("_source_file").alias("source_files"),
            F.min("_ingest_ts").alias("first_ingest_ts"),
            F.max("_ingest_ts").alias("last_ingest_ts"),
        )
        .where(F.col("copies") > 1)
        .withColumn(
            "kind", F.when(F.col("variants") == 1, "redelivery").otherwise("conflict")
        )
    )


def estimate_state_ttl_risk(
    bronze: DataFrame, ttls_minutes: Sequence[int] = CANDIDATE_LIMITS_MINUTES
) -> DataFrame:
    """Count the duplicates that streaming deduplication could miss under each candidate state TTL.

    An ID is safe if the event-time span of its valid rows is shorter than the TTL.
    """
    span = F.unix_micros(F.max("event_ts")) - F.unix_micros(F.min("event_ts"))
    id_stats = (
        valid_rows(bronze)
        .groupBy("event_id")
        .agg((F.count("*") - 1).alias("repeats"), span.alias("span"))
    )

    def summarize_risk(ttl: int) -> Column:
        at_risk = F.col("span") >= to_micros(ttl * MINUTE)
        return F.struct(
            F.lit(ttl).alias("limit_minutes"),
            F.count_if(F.col("repeats") > 0).alias("repeated_ids"),
            F.count_if(at_risk).alias("ids_at_risk"),
            F.zeroifnull(F.sum(F.when(at_risk, F.col("repeats")))).alias(
                "rows_at_risk"
            ),
        )

    return id_stats.agg(
        F.array([summarize_risk(ttl) for ttl in ttls_minutes]).alias("outcomes")
    ).select(F.inline("outcomes"))


def find_retry_clusters(bronze: DataFrame) -> DataFrame:
    """Cluster event IDs of the same order by transitively linking valid rows with the same ID or content."""
    members = connected_components(_build_content_edges(valid_rows(bronze))).toDF(
        "event_id", "cluster_id"
    )
    member_counts = members.withColumn("ids", F.lit(1))
    return with_group_totals(
        member_counts, ["cluster_id"], "event_id", F.sum, {"cluster_size": "ids"}
    ).select("event_id", "cluster_id", "cluster_size")


def _build_content_edges(events: DataFrame) -> DataFrame:
    """Link each ID to the minimum ID with the same content, giving n - 1 edges for n IDs instead of all pairs."""
    content_columns = list(schemas.CONTENT_COLUMNS)
    candidates = materialize(
        find_duplicate_candidates(
            events.select(*content_columns, "event_id"), content_columns
        ).distinct()
    )
    return (
        with_group_totals(
            candidates, content_columns, "event_id", F.min, {"low": "event_id"}
        )
        .where(F.col("event_id") != F.col("low"))
        .select(F.col("event_id").alias("high"), "low")
    )
