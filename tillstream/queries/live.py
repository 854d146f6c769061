"""Live scenarios simulated on recorded tables: clock skew, bursts, crashes, repairs and feed cutovers."""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.config import Feeds
from tillstream.errors import VerificationError
from tillstream.lake import Lake
from tillstream.operators import accounting
from tillstream.operators.bronze import feed
from tillstream.operators.gold import EVENTS, GOLD_TABLES, METRICS
from tillstream.operators.silver import valid_rows
from tillstream.plans import rehearsal, repair
from tillstream.plans.end_to_end import run_all_layers, run_derived_layers
from tillstream.plans.replay import cold_replay, compare_gold
from tillstream.queries import operations
from tillstream.queries import sql_parts as sql
from tillstream.queries.gold import GOLD_FOUR_TABLES_STREAM_SQL
from tillstream.queries.ingestion import BRONZE_INGEST_SQL, TOPIC_INGEST_STREAM_SQL
from tillstream.queries.inputs import (
    BRONZE_CLOCK_FAULTS,
    BRONZE_EVENTS,
    SILVER_EVENTS,
    DataDir,
    lake_from_feeds,
    create_scratch_lake,
)
from tillstream.queries.operations import (
    BACKFILL_FIRST,
    BACKFILL_LAST,
    GOLD_RESTART_AT,
    SILVER_RESTART_AT,
)
from tillstream.session import run_concurrently
from tillstream.sources import writers
from tillstream.sources.workspace import materialize
from tillstream.streaming import gold, silver
from tillstream.streaming.flows import Flow, run_flows

# Default ingestion-time cutoffs at which the simulations split their input tables.
GUARDED_RESTARTS = (
    datetime(2025, 9, 13, 12, tzinfo=UTC),
    datetime(2025, 9, 13, 16, tzinfo=UTC),
)
SILVER_COMMITS = (SILVER_RESTART_AT, datetime(2025, 9, 11, 16, 34, tzinfo=UTC))
GOLD_COMMITS = (datetime(2025, 9, 3, 16, 34, tzinfo=UTC), GOLD_RESTART_AT)

MAX_CLOCK_LEAD_SEC = 120
FILES_PER_COMMIT = 100

_BRONZE_COLUMNS = ", ".join(schemas.BRONZE.names)


def _with_delivery_number_sql(table: str, cutoffs: Sequence[datetime]) -> str:
    """Build a subquery that assigns each row a `delivery` number based on the ingestion-time cutoffs."""
    cutoffs_passed = " + ".join(
        f"(_ingest_ts >= TIMESTAMPTZ '{cutoff}')::INT" for cutoff in cutoffs
    )
    return f"(SELECT *, 1 + {cutoffs_passed} AS delivery FROM {table})"


def _is_late_sql(deadline: str, minutes: int, watermark_filter: str = "true") -> str:
    """Build a predicate that is true when the watermark has reached a row's deadline.

    Only rows from earlier deliveries that match `watermark_filter` advance the watermark.
    """
    prior_deliveries = (
        "ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    max_event_ts = f"date_trunc('millisecond', max(event_ts) FILTER ({watermark_filter}) OVER ({prior_deliveries}))"
    return f"coalesce({deadline} <= {max_event_ts} - INTERVAL {minutes} MINUTE, false)"


def _counted_by_gold_sql(table: str, cutoffs: Sequence[datetime]) -> str:
    return f"""(SELECT * EXCLUDE (window_start, window_end) FROM {sql.with_minute_window(_with_delivery_number_sql(table, cutoffs))}
                QUALIFY NOT {_is_late_sql("window_end", 2)})"""


def silver_clock_guard_stream(
    spark: SparkSession,
    data_dir: DataDir,
    max_clock_lead_sec: int = MAX_CLOCK_LEAD_SEC,
    second_run_at: datetime = GUARDED_RESTARTS[0],
    third_run_at: datetime = GUARDED_RESTARTS[1],
) -> DataFrame:
    """Run Silver three times with clock-skew quarantine; return each id's run number and future-dated row count."""
    lake = create_scratch_lake(spark, max_clock_lead_sec=max_clock_lead_sec)
    runs = rehearsal.rehearse_silver(
        lake, BRONZE_CLOCK_FAULTS.read(spark, data_dir), second_run_at, third_run_at
    )
    run_no = F.array_position(
        F.lit([run.run_id for run in runs]), F.col("_run_id")
    ).cast("int")
    future_dated_counts = valid_rows(lake.read_quarantine()).groupBy("event_id").count()
    joined_df = lake.read_silver().join(future_dated_counts, "event_id", "full")
    return joined_df.select(
        "event_id", run_no.alias("run_no"), F.zeroifnull("count").alias("ahead_rows")
    )


SILVER_CLOCK_GUARD_STREAM_SQL = f"""
WITH judged AS (
    SELECT *, {_is_late_sql("event_ts", 10, "NOT ahead")} AS late
    FROM (SELECT *, event_ts > _ingest_ts + INTERVAL {MAX_CLOCK_LEAD_SEC} SECOND AS ahead
          FROM {_with_delivery_number_sql("bronze_clock_faults", GUARDED_RESTARTS)} WHERE {sql.IS_VALID}))
SELECT event_id, min(delivery) FILTER (NOT ahead) AS run_no, {sql.count_if("ahead")} AS ahead_rows
FROM judged WHERE ahead OR NOT late GROUP BY event_id"""


def live_catch_up_stream(
    spark: SparkSession, data_dir: DataDir, files_per_commit: int = FILES_PER_COMMIT
) -> DataFrame:
    """Send large commits to the running, rate-limited Silver and Gold jobs; count input, dropped and stored rows."""
    silver_lake = create_scratch_lake(spark)
    gold_lake = create_scratch_lake(spark)
    bronze_replay_args = (
        BRONZE_EVENTS.read(spark, data_dir),
        silver_lake.bronze,
        SILVER_COMMITS,
    )
    silver_replay_args = (
        SILVER_EVENTS.read(spark, data_dir),
        gold_lake.silver,
        GOLD_COMMITS,
    )

    def run_catch_up(
        layer: str,
        lake: Lake,
        job: Callable,
        replay_args: tuple,
        count_stored: Callable,
    ) -> list[tuple]:
        runs = rehearsal.simulate_catch_up(
            lake, job, rehearsal.replay_deliveries(*replay_args, files_per_commit)
        )
        return [
            (
                layer,
                commit_no,
                run.input_rows(layer),
                run.rejected_rows,
                run.late_rows,
                count_stored(lake),
            )
            for commit_no, run in enumerate(runs, start=1)
        ]

    simulations = [
        partial(
            run_catch_up,
            "silver",
            silver_lake,
            silver.flows,
            bronze_replay_args,
            lambda lake: lake.read_silver().count(),
        ),
        partial(
            run_catch_up,
            "gold",
            gold_lake,
            _gold_flows,
            silver_replay_args,
            _count_gold_events,
        ),
    ]
    schema = "layer string, commit_no int, input_rows long, rejected_rows long, late_rows long, stored_events long"
    return spark.createDataFrame(
        [row for rows in run_concurrently(spark, simulations) for row in rows], schema
    )


def _gold_flows(lake: Lake) -> list[Flow]:
    return [gold.flow(lake)]


def _count_gold_events(lake: Lake) -> int:
    return lake.read_gold(EVENTS).agg(F.zeroifnull(F.sum("events_count"))).first()[0]


LIVE_CATCH_UP_STREAM_SQL = f"""
WITH commits AS (SELECT unnest([1, 2, 3]) AS commit_no),
into_silver AS (
    SELECT *, valid AND {_is_late_sql("event_ts", 10, "valid")} AS late
    FROM (SELECT *, {sql.IS_VALID} AS valid FROM {_with_delivery_number_sql("bronze_events", SILVER_COMMITS)})),
into_gold AS (
    SELECT *, {_is_late_sql("window_end", 2)} AS late FROM {sql.with_minute_window(_with_delivery_number_sql("silver_events", GOLD_COMMITS))})
SELECT 'silver' AS layer, commit_no, {sql.count_if("delivery = commit_no")} AS input_rows,
       {sql.count_if("delivery = commit_no AND NOT valid")} AS rejected_rows,
       {sql.count_if("delivery = commit_no AND late")} AS late_rows,
       count(DISTINCT event_id) FILTER (valid AND NOT late) AS stored_events
FROM commits LEFT JOIN into_silver ON delivery <= commit_no GROUP BY commit_no
UNION ALL
SELECT 'gold', commit_no, {sql.count_if("delivery = commit_no")}, 0, {sql.count_if("delivery = commit_no AND late")},
       {sql.count_if("NOT late AND window_end + INTERVAL 2 MINUTE <= latest")}
FROM (SELECT *, max(event_ts) OVER (PARTITION BY commit_no) AS latest
      FROM commits LEFT JOIN into_gold ON delivery <= commit_no) GROUP BY commit_no"""


def gold_atomic_commit_stream(
    spark: SparkSession, data_dir: DataDir, crash_at: datetime = GOLD_RESTART_AT
) -> DataFrame:
    """Crash the Gold job between write and commit; summarize the data visible before and after the restart."""
    lake = create_scratch_lake(spark, max_files_per_trigger=0)

    def summarize_stage(stage: str) -> DataFrame:
        summary_df = accounting.summarize_gold_partitions(
            {table.name: lake.read_gold(table) for table in GOLD_TABLES}
        )
        return summary_df.drop("first_window").select(F.lit(stage).alias("stage"), "*")

    deliveries = rehearsal.replay_deliveries(
        SILVER_EVENTS.read(spark, data_dir), lake.silver, [crash_at]
    )
    next(deliveries)
    run_flows(lake, _gold_flows(lake))
    next(deliveries)
    rehearsal.simulate_gold_crash(lake)
    post_crash_df = materialize(summarize_stage("crashed"))
    run_flows(lake, _gold_flows(lake))
    return post_crash_df.union(summarize_stage("recovered"))


GOLD_ATOMIC_COMMIT_STREAM_SQL = " UNION ALL ".join(
    f"""(WITH counted AS {subquery}, silver_events AS (FROM counted)
         SELECT '{stage}' AS stage, * EXCLUDE (first_window) FROM ({GOLD_FOUR_TABLES_STREAM_SQL}))"""
    for stage, subquery in {
        "crashed": f"(FROM main.silver_events WHERE _ingest_ts < TIMESTAMPTZ '{GOLD_RESTART_AT}')",
        "recovered": _counted_by_gold_sql("main.silver_events", [GOLD_RESTART_AT]),
    }.items()
)


def live_lake_repair(
    spark: SparkSession,
    data_dir: DataDir,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Backfill and merge into the live job's Silver table, resume the streams, and return the health metrics."""
    lake = create_scratch_lake(spark)

    def run_live_jobs() -> None:
        run_flows(lake, silver.flows(lake))
        run_flows(lake, _gold_flows(lake))

    writers.append(
        SILVER_EVENTS.read(spark, data_dir).select(schemas.BRONZE.names), lake.bronze
    )
    run_live_jobs()
    writers.append(BRONZE_EVENTS.read(spark, data_dir), lake.bronze)
    with repair.SilverRepair(lake) as silver_repair:
        silver_repair.backfill(first, last)
        silver_repair.merge(lake.read_bronze())
    run_live_jobs()
    return lake.read_gold(METRICS).drop("computed_at", "window_date")


_IN_BACKFILL = (
    f"{sql.utc_date('event_ts')} BETWEEN '{BACKFILL_FIRST}' AND '{BACKFILL_LAST}'"
)

LIVE_LAKE_REPAIR_SQL = f"""
WITH streamed AS (SELECT {_BRONZE_COLUMNS} FROM silver_events WHERE {sql.IS_VALID}),
bronze_events AS (FROM streamed UNION ALL SELECT {_BRONZE_COLUMNS} FROM main.bronze_events),
untouched AS (FROM streamed WHERE NOT {_IN_BACKFILL}),
repaired AS (
    SELECT *, {sql.DERIVED_COLUMNS}
    FROM (FROM untouched UNION ALL FROM {sql.FIRST_DELIVERIES} ANTI JOIN untouched USING (event_id)))
SELECT window_start, window_end, {sql.HEALTH_METRICS} FROM {sql.closed_minutes_sql("repaired")} GROUP BY ALL"""


def readmit_and_replay(
    spark: SparkSession,
    data_dir: DataDir,
    readmit_at: datetime = SILVER_RESTART_AT,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Readmit quarantined events midway, then backfill and replay; return the rebuilt Silver with each row's origin."""
    lake = create_scratch_lake(spark)
    deliveries = rehearsal.replay_deliveries(
        BRONZE_EVENTS.read(spark, data_dir), lake.bronze, [readmit_at]
    )
    next(deliveries)
    run_derived_layers(lake)
    repair.readmit_into_silver(lake)
    next(deliveries)
    repair.backfill_silver(lake, first, last)
    _verify_readmissions(lake)
    rebuilt_df = cold_replay(lake).read_silver().select(schemas.BRONZE.names)
    origins_df = lake.read_readmissions().select(
        "event_id", F.lit("readmitted").alias("origin")
    )
    return rebuilt_df.join(origins_df, "event_id", "left").fillna(
        {"origin": "accepted"}
    )


def _verify_readmissions(lake: Lake) -> None:
    readmitted_df = lake.read_readmissions()
    stored_df = (
        lake.read_silver()
        .select(readmitted_df.columns)
        .join(readmitted_df, "event_id", "left_semi")
    )
    if (
        not stored_df.exceptAll(readmitted_df)
        .union(readmitted_df.exceptAll(stored_df))
        .isEmpty()
    ):
        raise VerificationError(
            "Silver does not hold each readmitted event exactly once"
        )


READMIT_AND_REPLAY_SQL = f"""
WITH readmitted AS (
    WITH bronze_events AS (FROM main.bronze_events WHERE _ingest_ts < TIMESTAMPTZ '{SILVER_RESTART_AT}')
    SELECT {_BRONZE_COLUMNS} FROM ({operations.QUARANTINE_READMIT_SQL}))
SELECT *, 'readmitted' AS origin FROM readmitted
UNION ALL
SELECT {_BRONZE_COLUMNS}, 'accepted' FROM {sql.FIRST_DELIVERIES} ANTI JOIN readmitted USING (event_id)"""


def feed_cutover_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load the file and topic feeds into shared Silver and Gold tables; return Silver with each event's source feed."""
    lake = lake_from_feeds(spark, data_dir).with_settings(feeds=Feeds.BOTH)
    run_all_layers(lake)
    return lake.read_silver().select(
        *schemas.EVENT.names, "_ingest_ts", feed().alias("feed"), "processing_delay_sec"
    )


FEED_CUTOVER_RUN_SQL = f"""
SELECT *, {sql.PROCESSING_DELAY_SQL} AS processing_delay_sec
FROM (SELECT event_id, {sql.CONTENT}, _ingest_ts, 'files' AS feed FROM ({BRONZE_INGEST_SQL})
      UNION ALL SELECT event_id, {sql.CONTENT}, _ingest_ts, 'topic' FROM ({TOPIC_INGEST_STREAM_SQL}))
WHERE {sql.IS_VALID} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingest_ts, {sql.CONTENT}, feed) = 1"""


def gold_before_and_after_replay(
    spark: SparkSession, data_dir: DataDir, restart_at: datetime = SILVER_RESTART_AT
) -> DataFrame:
    """Build Gold in two runs and replay it; count unchanged, changed, removed and added rows per table and date."""
    lake = create_scratch_lake(spark)
    for _ in rehearsal.replay_deliveries(
        BRONZE_EVENTS.read(spark, data_dir), lake.bronze, [restart_at]
    ):
        run_derived_layers(lake)
    return compare_gold(lake, cold_replay(lake))


def _comparison_sql(name: str, key: str, aggregates: str) -> str:
    before, after = (
        f"(SELECT {key}, [{aggregates}] AS {alias} FROM {sql.closed_minutes_sql(source)} GROUP BY ALL)"
        for alias, source in (("before", "counted"), ("after", "rebuilt"))
    )
    return f"""
SELECT '{name}' AS table_name, {sql.utc_date("window_start")} AS window_date,
       {sql.count_if("before = after")} AS same, {sql.count_if("before <> after")} AS changed,
       {sql.count_if("after IS NULL")} AS only_stored, {sql.count_if("before IS NULL")} AS only_rebuilt,
       same = count(*) AS in_parity
FROM {before} FULL JOIN {after} USING ({key}) GROUP BY table_name, window_date"""


GOLD_BEFORE_AND_AFTER_REPLAY_SQL = f"""
WITH rebuilt AS (SELECT *, {sql.DERIVED_COLUMNS} FROM {sql.FIRST_DELIVERIES}),
counted AS {_counted_by_gold_sql("rebuilt", [SILVER_RESTART_AT])}""" + " UNION ALL ".join(
    _comparison_sql(*table_spec)
    for table_spec in [
        ("events_per_minute", "window_start", "count(*)"),
        ("delay_buckets_per_minute", "window_start, delay_bucket", "count(*)"),
        (
            "latency_percentiles_per_minute",
            "window_start",
            ", ".join(map(sql.percentile, (50, 90, 99))),
        ),
        ("metrics_per_minute", "window_start", "count(*)"),
    ]
)
