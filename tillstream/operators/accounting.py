"""Row count reconciliation, lineage and rebuild parity checks that detect lost or duplicated rows across layers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions import rules
from tillstream.functions.instants import utc_date
from tillstream.operators.gold import GoldTable
from tillstream.operators.silver import first_deliveries

PARITY_OUTCOMES = ("same", "changed", "only_stored", "only_rebuilt")


def summarize_layers(layers: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return the row count and time range per layer, given each layer's DataFrame and timestamp column name."""
    summaries = [
        df.agg(
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.min(time_column).alias("earliest_ts"),
            F.max(time_column).alias("latest_ts"),
        )
        for layer, (df, time_column) in layers.items()
    ]
    return reduce(DataFrame.union, summaries)


def summarize_silver_partitions(
    silver: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Return the row count, total units and time range per event date."""
    return silver.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.sum("qty").alias("units"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        *extra_aggregates,
    )


def summarize_gold_partitions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, event count (null without a count column) and window range per Gold table and date."""
    labelled = []
    for name, df in tables.items():
        count = next(
            (F.col(column) for column in df.columns if column.endswith("_count")),
            F.lit(None),
        )
        labelled.append(
            df.select(
                F.lit(name).alias("table_name"),
                "window_date",
                "window_start",
                count.cast("long").alias("n"),
            )
        )
    return (
        reduce(DataFrame.union, labelled)
        .groupBy("table_name", "window_date")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("n").alias("events_count"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
    )


def reconcile_row_counts(bronze: DataFrame) -> DataFrame:
    """Break down Bronze row counts per ingest date into rejected, duplicate and expected Silver rows.

    Grouping sets compute both the per-date counts and each ID's first ingest date in a single scan.
    """
    day = utc_date("_ingest_ts")
    valid_id = F.when(rules.is_valid(), F.col("event_id"))
    groups = (
        bronze.select(
            day.alias("day"),
            day.alias("ingest_date"),
            valid_id.alias("id"),
            rules.is_valid().alias("valid"),
        )
        .groupingSets([["day"], ["id"]], "day", "id")
        .agg(
            F.min("ingest_date").alias("ingest_date"),
            F.count("*").alias("rows"),
            F.count_if("valid").alias("valid"),
        )
    )
    row_count, valid_count = (
        F.sum(F.when(F.col("day").isNotNull(), F.col(name)))
        for name in ("rows", "valid")
    )
    return groups.groupBy("ingest_date").agg(
        row_count.alias("bronze_rows"),
        valid_count.alias("valid_rows"),
        (row_count - valid_count).alias("bad_rows"),
        (valid_count - F.count("id")).alias("duplicate_rows"),
        F.count("id").alias("silver_rows"),
    )


def summarize_run_lineage(silver: DataFrame) -> DataFrame:
    """Summarize each job run's output per event date, including its share of that date's rows."""
    return (
        silver.groupBy("_run_id", "_job_version", "event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("_source_file").alias("source_files"),
            F.count_distinct("store_id").alias("stores"),
            F.min("_ingest_ts").alias("first_ingest_ts"),
            F.max("_ingest_ts").alias("last_ingest_ts"),
        )
        .withColumn(
            "date_share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("event_date")),
        )
    )


def check_parity(
    stored: DataFrame,
    rebuilt: DataFrame,
    join_keys: Sequence[str],
    compare_columns: Sequence[str],
    date_column: str,
) -> DataFrame:
    """Count unchanged, changed, stored-only and rebuilt-only rows per date. Join keys must be unique on each side."""

    def prepare_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *join_keys,
            F.struct(*compare_columns).alias(name),
            F.col(date_column).alias(f"{name}_date"),
        )

    outcome = (
        F.when(F.isnull("rebuilt"), "only_stored")
        .when(F.isnull("stored"), "only_rebuilt")
        .when(F.col("stored") == F.col("rebuilt"), "same")
        .otherwise("changed")
    )
    return (
        prepare_side(stored, "stored")
        .join(prepare_side(rebuilt, "rebuilt"), list(join_keys), "full")
        .select(
            F.coalesce("stored_date", "rebuilt_date").alias(date_column),
            outcome.alias("outcome"),
        )
        .groupBy(date_column)
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in PARITY_OUTCOMES
            ),
            F.every(F.col("outcome") == "same").alias("in_parity"),
        )
    )


def check_silver_parity(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare stored Silver with a rebuild from Bronze on content columns, ignoring lineage and delays."""
    rebuilt = first_deliveries(bronze).withColumn("event_date", utc_date("event_ts"))
    return check_parity(
        silver, rebuilt, ["event_id"], schemas.CONTENT_COLUMNS, "event_date"
    )


def check_gold_parity(
    stored: DataFrame, rebuilt: DataFrame, table: GoldTable
) -> DataFrame:
    """Compare the metrics of two versions of a Gold table, ignoring `computed_at`."""
    metric_columns = [
        name
        for name in table.schema.names
        if name not in (*table.key, "computed_at", "window_date")
    ]
    return check_parity(stored, rebuilt, table.key, metric_columns, "window_date")
