"""Batch writers for Parquet tables. They never delete existing data and are safe to retry after a crash."""

import secrets
from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.errors import UnsafeTargetError
from tillstream.sources import files
from tillstream.sources.tables import CHANGES_DIR, RETIRED, STAGED, is_file_sink_output


def compression(spark: SparkSession) -> str:
    """Return the configured codec, or Zstandard. The data is mostly IDs and hashes, which Snappy compresses poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def rebalance_by_partition(rows: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance by the partition column to write fewer files. Adaptive query execution splits large partitions."""
    return rows.hint("rebalance", partition_column)


def create(
    rows: DataFrame, path: str, *partition_columns: str, codec: str | None = None
) -> None:
    """Write a new table, using the session's codec by default. Raise if the path already exists."""
    if files.exists(rows.sparkSession, path):
        raise UnsafeTargetError(f"{path} exists already; choose a new folder")
    rows.write.partitionBy(*partition_columns).parquet(path, compression=codec)


def append(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Append rows to a table, creating it if it does not exist."""
    require_batch_table(rows.sparkSession, path)
    # Hadoop commits all task output under the attempt ID, including output from a previously
    # killed job. A random attempt ID keeps those orphaned files out of the table.
    writer = rows.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )
    writer.mode("append").partitionBy(*partition_columns).parquet(
        path, compression=compression(rows.sparkSession)
    )


def overwrite_date_partitions(
    rows: DataFrame, path: str, partition_column: str, dates: Iterable[date | str]
) -> str:
    """Overwrite the given date partitions with `rows`. Dates with no input rows end up empty.

    The rows are staged first, since they may be derived from the table itself. Each partition is then
    swapped in with two renames. Returns the backup directory holding the previous partitions for rollback.
    """
    spark = rows.sparkSession
    require_batch_table(spark, path)
    change_dir = files.OwnFolder(
        spark, files.join(path, CHANGES_DIR), f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    ).path
    create(rows, files.join(change_dir, STAGED), partition_column)
    target_partitions = {f"{partition_column}={day}" for day in dates}
    staged_partitions = _list_partitions(spark, files.join(change_dir, STAGED))
    if unexpected_partitions := staged_partitions - target_partitions:
        raise UnsafeTargetError(
            f"rows lie outside the dates to replace: {', '.join(sorted(unexpected_partitions))}"
        )
    existing_partitions = _list_partitions(spark, path)
    for partition in sorted(target_partitions):
        if partition in existing_partitions:
            files.move(
                spark,
                files.join(path, partition),
                files.join(change_dir, RETIRED, partition),
            )
        if partition in staged_partitions:
            files.move(
                spark,
                files.join(change_dir, STAGED, partition),
                files.join(path, partition),
            )
    return files.join(change_dir, RETIRED)


def recover_interrupted_swaps(spark: SparkSession, path: str) -> None:
    """Complete any partition swap interrupted by a crash. Call this before reading a table to modify it."""
    for change_name in sorted(
        files.names(spark, files.join(path, CHANGES_DIR)), reverse=True
    ):
        staging_dir, backup_dir = (
            files.join(path, CHANGES_DIR, change_name, subdir)
            for subdir in (STAGED, RETIRED)
        )
        for partition in _list_partitions(spark, staging_dir) & _list_partitions(
            spark, backup_dir
        ):
            if not files.exists(spark, files.join(path, partition)):
                files.move(
                    spark,
                    files.join(staging_dir, partition),
                    files.join(path, partition),
                )


def require_batch_table(spark: SparkSession, path: str) -> None:
    """Refuse a folder that a streaming file sink owns: its readers would never see a batch job's files."""
    if is_file_sink_output(spark, path):
        raise UnsafeTargetError(
            f"{path} belongs to a streaming file sink; work on a compacted copy of it"
        )


def _list_partitions(spark: SparkSession, folder: str) -> set[str]:
    return {name for name in files.names(spark, folder) if not files.is_hidden(name)}
