"""Read and write time-windowed tables, partitioned by window start date."""

import logging
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.sources import files, horizon, writers
from tillstream.sources.tables import list_date_partitions, read_table_files

logger = logging.getLogger(__name__)

_START, _DATE = "window_start", "window_date"
_EPOCH = date(1970, 1, 1)


def get_latest_committed_date(spark: SparkSession, path: str) -> date | None:
    """Return the latest partition date with committed windows, or None if there is none."""
    end = horizon.get_table_horizon(spark, path)
    return next(
        (
            day
            for day in _iter_dates_desc(spark, path)
            if end is None or (day - _EPOCH).total_seconds() < end
        ),
        None,
    )


def has_windows_since(
    spark: SparkSession, path: str, schema: StructType, epoch_second: int
) -> bool:
    """Check if any window, committed or not, starts at or after `epoch_second`. Reads only the latest partition."""
    writers.recover_interrupted_swaps(spark, path)
    latest_date = next(_iter_dates_desc(spark, path), None)
    if latest_date is None:
        return False
    existing_df = read_table_files(spark, path, schema, (latest_date, latest_date))
    return not existing_df.where(F.unix_seconds(_START) >= epoch_second).isEmpty()


def append_windows(rows: DataFrame, path: str, date_count: int) -> None:
    """Append new windows that span `date_count` date partitions."""
    writers.append(_repartition_by_date(rows, date_count), path, _DATE)


def replace_windows(rows: DataFrame, path: str) -> None:
    """Upsert whole windows, replacing all their existing rows. Only affected date partitions are rewritten."""
    spark = rows.sparkSession
    writers.recover_interrupted_swaps(spark, path)
    existing_df = (
        read_table_files(spark, path, rows.schema)
        if files.exists(spark, path)
        else rows.limit(0)
    )
    window_keys_df = rows.select(_START)
    affected_dates_df = rows.select(_DATE).union(
        existing_df.join(window_keys_df, _START, "left_semi").select(_DATE)
    )
    dates = affected_dates_df.agg(F.collect_set(F.col(_DATE).cast("string"))).first()[0]
    if not dates:
        return
    unchanged_df = existing_df.where(F.col(_DATE).isin(dates)).join(
        window_keys_df, _START, "left_anti"
    )
    backup_dir = writers.overwrite_date_partitions(
        _repartition_by_date(rows.unionByName(unchanged_df), len(dates)),
        path,
        _DATE,
        dates,
    )
    logger.info(
        "rewrote %d dates of %s; the former partitions are in %s",
        len(dates),
        path,
        backup_dir,
    )


def _iter_dates_desc(spark: SparkSession, path: str) -> Iterator[date]:
    """Iterate over the dates of non-empty partitions, newest first."""
    return (
        day
        for day, subdir in reversed(list_date_partitions(spark, path, _DATE).items())
        if files.has_data(spark, subdir)
    )


def _repartition_by_date(rows: DataFrame, date_count: int) -> DataFrame:
    """Repartition to write one sorted file per date. Each date has few windows, regardless of event volume."""
    return rows.repartition(date_count, _DATE).sortWithinPartitions(_DATE, _START)
