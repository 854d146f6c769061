"""Data quality metrics for Bronze, including which stores send invalid rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.instants import seconds_between, utc_date
from tillstream.operators.silver import rejected_rows
from tillstream.operators.skew import join_lookup
from tillstream.operators.windows import aggregate_windows
from tillstream.sources.workspace import materialize


def count_rule_violations(bronze: DataFrame) -> DataFrame:
    """Count the rows that violate each rule, and the rows that violate only that rule."""
    violations = rules.violations()
    pattern_counts = bronze.groupBy(
        *(flag.cast("int").alias(rule) for rule, flag in violations.items())
    ).count()
    has_single_violation = sum(map(F.col, violations)) == 1

    def count_rows(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    rule_counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            count_rows(F.col(rule) == 1).alias("failed_rows"),
            count_rows((F.col(rule) == 1) & has_single_violation).alias(
                "sole_cause_rows"
            ),
        )
        for rule in violations
    ]
    totals = pattern_counts.agg(
        F.array(rule_counts).alias("rules"), count_rows(F.lit(True)).alias("total_rows")
    )
    return totals.select(F.inline("rules"), "total_rows")


def rejects_with_reasons(bronze: DataFrame) -> DataFrame:
    """Return each rejected row with a comma-separated list of the rules it violates."""
    return rejected_rows(bronze).withColumn(
        "reasons", F.array_join(rules.violated_rule_names(), ",")
    )


def reject_rates_by_store(bronze: DataFrame) -> DataFrame:
    """Return the reject rate per ingest date and store, along with the overall rate for that date."""
    ingest_date = utc_date("_ingest_ts").alias("ingest_date")
    store_rates = materialize(
        bronze.groupBy(ingest_date, "store_id").agg(*_reject_aggregates())
    )
    daily_rate = (F.sum("bad_rows") / F.sum("row_count")).alias("day_reject_rate")
    return join_lookup(
        store_rates, store_rates.groupBy("ingest_date").agg(daily_rate), ["ingest_date"]
    )


def reject_rates_by_minute(
    bronze: DataFrame, max_clock_lead_sec: int | None = None
) -> DataFrame:
    """Return the reject rate per minute of ingest time, since rejected rows may have no event time."""
    return aggregate_windows(
        bronze, "_ingest_ts", _reject_aggregates(max_clock_lead_sec)
    )


def detect_clock_skew(
    bronze: DataFrame, reset_threshold: timedelta = timedelta(days=365)
) -> DataFrame:
    """Find stores with event times after ingestion (ahead) or more than `reset_threshold` before it (reset)."""
    delay = seconds_between("event_ts", "_ingest_ts")
    return (
        bronze.dropna(subset=["store_id", "event_ts"])
        .groupBy("store_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay < 0).alias("ahead_rows"),
            F.count_if(delay > int(reset_threshold.total_seconds())).alias(
                "reset_rows"
            ),
            (F.count_if(delay < 0) / F.count("*")).alias("ahead_share"),
            F.max(F.when(delay < 0, -delay)).alias("max_ahead_sec"),
        )
        .where(F.col("ahead_rows") + F.col("reset_rows") > 0)
    )


def _reject_aggregates(max_clock_lead_sec: int | None = None) -> list[Column]:
    total = F.count("*")
    rejected = F.count_if(~rules.is_valid(max_clock_lead_sec))
    return [
        total.alias("row_count"),
        rejected.alias("bad_rows"),
        (rejected / total).alias("reject_rate"),
    ]
