"""Simulate restarts, bursts and crashes by replaying recorded data.

A recorded table is split into deliveries by ingestion time and replayed to a job. This shows which rows the job
keeps and which it drops as late if it is restarted, overloaded or killed at those points.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.errors import UnsafeTargetError
from tillstream.lake import Lake
from tillstream.operators.gold import GOLD_TABLES, GoldTable
from tillstream.operators.silver import new_run_id
from tillstream.sources import files, writers
from tillstream.streaming import gold, silver
from tillstream.streaming.flows import Flow, RunningFlows, run_flows
from tillstream.streaming.progress import BatchProgress

logger = logging.getLogger(__name__)

_IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"


@dataclass(frozen=True)
class Run:
    """Progress of the micro-batches that a job ran for one delivery."""

    batches: list[BatchProgress]
    run_id: str | None = None

    @property
    def late_rows(self) -> int:
        return sum(batch.late_rows for batch in self.batches)

    @property
    def rejected_rows(self) -> int:
        return sum(batch.rejected_rows for batch in self.batches)

    @property
    def ahead_rows(self) -> int:
        return sum(batch.ahead_rows for batch in self.batches)

    @property
    def final_watermark(self) -> str | None:
        return max(
            (batch.watermark for batch in self.batches if batch.watermark), default=None
        )

    def input_rows(self, stream: str) -> int:
        return sum(batch.input_rows for batch in self.batches if batch.stream == stream)


class RehearsedCrash(Exception):
    """Failure injected by a crash simulation."""


def rehearse_silver(
    lake: Lake, recorded_bronze: DataFrame, *restarts: datetime
) -> list[Run]:
    """Run the Silver job in an unused lake, once for each ingestion interval delimited by `restarts`."""
    lake = lake.with_settings(max_files_per_trigger=0)
    runs = []
    for number in replay_deliveries(recorded_bronze, lake.bronze, restarts):
        run_id = new_run_id()
        runs.append(run := Run(run_flows(lake, silver.flows(lake, run_id)), run_id))
        logger.info(
            "Silver run %d dropped %d rows as late and found %d ahead",
            number,
            run.late_rows,
            run.ahead_rows,
        )
    return runs


def rehearse_gold(
    lake: Lake,
    recorded_silver: DataFrame,
    restart_at: datetime,
    tables: Sequence[GoldTable] = GOLD_TABLES,
) -> list[Run]:
    """Run the Gold job twice in an unused lake: on the rows ingested before `restart_at`, then on the rest."""
    lake = lake.with_settings(max_files_per_trigger=0)
    deliveries = replay_deliveries(recorded_silver, lake.silver, [restart_at])
    return [Run(run_flows(lake, [gold.flow(lake, tables)])) for _ in deliveries]


def simulate_catch_up(
    lake: Lake, job: Callable[[Lake], Sequence[Flow]], deliveries: Iterator[int]
) -> Iterator[Run]:
    """Initialize a job on the first delivery from `replay_deliveries`, then keep it running through the rest.

    Only the trigger interval is overridden. Each result is yielded once the job has caught up.
    """
    next(deliveries)
    flows = job(lake)
    yield Run(run_flows(lake, flows))
    with RunningFlows(lake, flows, _IMMEDIATE_TRIGGER_INTERVAL) as running:
        for _ in deliveries:
            yield Run(running.catch_up())


def simulate_gold_crash(lake: Lake) -> None:
    """Run the Gold job until it writes newly closed windows, then inject a failure before the commit."""
    job = gold.flow(lake)

    def write_and_fail(batch_df: DataFrame, batch_id: int) -> None:
        if job.sink.write.write_uncommitted(batch_df) is not None:
            raise RehearsedCrash(f"batch {batch_id} is written, but not committed")

    try:
        run_flows(lake, [replace(job, sink=replace(job.sink, write=write_and_fail))])
    except StreamingQueryException as error:
        if RehearsedCrash.__name__ not in str(error):
            raise
        logger.info("the Gold job crashed as rehearsed")


def replay_deliveries(
    recorded: DataFrame,
    input_dir: str,
    cutoffs: Sequence[datetime],
    n_files: int | None = None,
) -> Iterator[int]:
    """Write the recorded rows to a job's input, one ingestion interval at a time, yielding each delivery number.

    Each delivery is published atomically as a subdirectory, split into `n_files` files if specified.
    """
    spark = recorded.sparkSession
    if files.exists(spark, input_dir):
        raise UnsafeTargetError(
            f"{input_dir} exists already; a rehearsal needs an unused lake"
        )
    delivery_number = sum(
        ((F.col("_ingest_ts") >= cutoff).cast("int") for cutoff in cutoffs), F.lit(1)
    )
    for number in range(1, len(cutoffs) + 2):
        df = recorded.where(delivery_number == number)
        staging_dir = files.join(input_dir, f"_staged-{number}")
        writers.create(df.repartition(n_files) if n_files else df, staging_dir)
        files.move(spark, staging_dir, files.join(input_dir, f"delivery={number}"))
        yield number
