"""Small-file compaction for date-partitioned tables."""

import logging
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.errors import ConfigurationError, MissingInputError, VerificationError
from tillstream.sources import files, writers
from tillstream.sources.tables import read_table, require_path, infer_schema
from tillstream.sources.workspace import get_shared_dir

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
TRIAL_ROWS = 200_000

# Counts keyed by date. Dates are strings because a faulty clock can produce values outside Python's date range.
_RowCountsByDate = dict[str | None, int]


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    date_column: str = "event_date",
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact all rows and columns into a new directory, verify row counts per date, and return the new table.

    Each date gets as many files as it can fill, with a minimum of one. Each file is written by its own task,
    so large date partitions are written in parallel. The source is not modified.
    """
    if target_file_bytes < 1:
        raise ConfigurationError("the target file size must be positive")
    require_path(spark, source, "The table to compact")
    schema = infer_schema(spark, source, every_file=True)
    if schema is None:
        raise MissingInputError(f"{source} holds no files to compact")
    rows = read_table(spark, source, schema)
    expected = _count_rows_by_date(rows, date_column)
    rows_per_file = _estimate_rows_per_file(
        rows, expected, files.total_bytes(spark, source), target_file_bytes
    )
    file_counts = {
        day: max(1, count // rows_per_file) for day, count in expected.items()
    }
    writers.create(
        _one_task_per_file(rows, date_column, file_counts), target, date_column
    )

    compacted = spark.read.schema(schema).parquet(target)
    actual = _count_rows_by_date(compacted, date_column)
    if mismatches := [
        str(day)
        for day in expected.keys() | actual.keys()
        if expected.get(day) != actual.get(day)
    ]:
        raise VerificationError(
            f"{target} differs from {source} in the rows of {', '.join(sorted(mismatches))}"
        )
    logger.info(
        "compacted %d rows into at most %d files",
        sum(actual.values()),
        sum(file_counts.values()),
    )
    return compacted


def _count_rows_by_date(rows: DataFrame, date_column: str) -> _RowCountsByDate:
    return dict(
        rows.groupBy(date_column)
        .count()
        .select(F.col(date_column).cast("string"), "count")
        .collect()
    )


def _estimate_rows_per_file(
    rows: DataFrame, row_counts: _RowCountsByDate, source_bytes: int, file_bytes: int
) -> int:
    """Estimate how many rows fit in a file of `file_bytes`.

    Small files inflate the source size, and a stronger codec may have halved it, so it is only used to detect when
    every date fits in a single file. Otherwise the row size is measured by writing a sample.
    """
    total_rows = sum(row_counts.values())
    max_partition_rows = max(row_counts.values(), default=1)
    if not total_rows or source_bytes * max_partition_rows / total_rows < file_bytes:
        return max_partition_rows
    spark = rows.sparkSession
    sample_dir = files.OwnFolder(spark, get_shared_dir(spark), "compaction-trial")
    try:
        writers.create(
            rows.sample(min(1.0, TRIAL_ROWS / total_rows), seed=0).repartition(1),
            sample_dir.path,
        )
        sample_count = read_table(spark, sample_dir.path, rows.schema).count()
        return max(
            1, file_bytes * sample_count // files.total_bytes(spark, sample_dir.path)
        )
    finally:
        sample_dir.discard()


def _one_task_per_file(
    rows: DataFrame, date_column: str, file_counts: _RowCountsByDate
) -> DataFrame:
    """Assign each date a range of partitions and distribute its rows by hash, so that retries are deterministic."""
    if not file_counts:
        return rows
    counts = list(file_counts.values())
    layout = pa.table(
        {
            "_date": pa.array(file_counts.keys(), pa.string()),
            "_files": counts,
            "_first_task": [0, *accumulate(counts[:-1])],
        }
    )
    partition_id = (
        F.col("_first_task") + F.pmod(F.xxhash64(*rows.columns), "_files")
    ).cast("int")
    layout_df = F.broadcast(rows.sparkSession.createDataFrame(layout))
    joined = rows.join(
        layout_df, F.col(date_column).eqNullSafe(F.col("_date").cast("date"))
    )
    return joined.repartitionById(sum(counts), partition_id).select(rows.columns)
