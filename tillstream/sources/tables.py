"""Batch and streaming readers for Parquet tables with a declared schema."""

import re
from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream.errors import MissingInputError, SchemaMismatchError
from tillstream.sources import files, horizon, revisions
from tillstream.sources.revisions import Revision

# Metadata log directory where a streaming file sink records the files of its committed batches.
SINK_LOG_DIR = "_spark_metadata"

# Hidden directory inside a table, with one subdirectory per partition overwrite.
CHANGES_DIR = "_changes"
STAGED, RETIRED = "staged", "retired"

# Match years 1-9999 only. Spark supports dates outside that range, and a faulty clock can produce them.
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def read_table(
    spark: SparkSession, path: str, schema: StructType, revision: Revision | None = None
) -> DataFrame:
    """Read committed rows with the declared columns in schema order. Defaults to the published revision."""
    return _read_committed(
        spark,
        path,
        lambda directory: read_table_files(spark, directory, schema),
        revision,
    )


def read_date_range(
    spark: SparkSession,
    path: str,
    schema: StructType,
    start: date,
    end: date | None = None,
) -> DataFrame:
    """Read committed rows for one date or an inclusive date range. The table's last column must be a date."""
    return _read_committed(
        spark,
        path,
        lambda directory: read_table_files(
            spark, directory, schema, (start, end or start)
        ),
    )


def read_table_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Read a table's own files, including uncommitted rows. Partitions that are mid-swap are read from staging.

    Spark lists every file in a table before partition pruning, so only the directories within `date_range` are
    passed to it. File sink output is the exception, because only its metadata log identifies the valid files.
    """
    date_column, locations = schema.names[-1], {}
    if (
        date_range or files.exists(spark, files.join(path, CHANGES_DIR))
    ) and not is_file_sink_output(spark, path):
        locations = _resolve_partition_locations(spark, path, date_column)
    if locations:
        paths_by_base = {path: []}
        for name, base in locations.items():
            if not date_range or (
                (day := _parse_partition_date(name))
                and date_range[0] <= day <= date_range[1]
            ):
                paths_by_base.setdefault(base, []).append(files.join(base, name))
        dfs = [
            spark.read.schema(schema).option("basePath", base).parquet(*paths)
            for base, paths in paths_by_base.items()
        ]
    else:
        dfs = [spark.read.schema(schema).parquet(path)]
    combined_df = reduce(DataFrame.union, (df.selectExpr(*schema.names) for df in dfs))
    return (
        combined_df.where(F.col(date_column).between(*date_range))
        if date_range
        else combined_df
    )


def list_date_partitions(
    spark: SparkSession, path: str, column: str
) -> dict[date, str]:
    """Map each date to its partition path, oldest first. Empty if the table is not partitioned by `column`."""
    locations = sorted(_resolve_partition_locations(spark, path, column).items())
    return {
        day: files.join(base, name)
        for name, base in locations
        if (day := _parse_partition_date(name))
    }


def is_file_sink_output(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, files.join(path, SINK_LOG_DIR))


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream a table's existing and new files, reading at most `max_files` per micro-batch."""
    return (
        create_rate_limited_reader(spark, max_files)
        .schema(schema)
        .parquet(resolve_stream_path(spark, path))
    )


def create_rate_limited_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    """Create a reader that relists files for every batch, so a batch below `max_files` implies no backlog."""
    return (
        spark.readStream.options(maxFilesPerTrigger=max_files, maxCachedFiles=0)
        if max_files
        else spark.readStream
    )


def resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob pattern, since Spark only streams directories and globs."""
    if not files.is_file(spark, path):
        return path
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def require_path(spark: SparkSession, path: str, label: str) -> None:
    if not files.exists(spark, path):
        raise MissingInputError(
            f"{label} is missing at {path}; check the path or start the job that writes it"
        )


def require_table(
    spark: SparkSession, path: str, schema: StructType, label: str
) -> None:
    """Raise unless the table exists with the declared columns. Extra columns and tables with no files are allowed."""
    require_path(spark, path, label)
    stored_schema = infer_schema(spark, path)
    if stored_schema is None:
        return
    missing_column_errors = [
        f"{name} is absent" for name in schema.names if name not in stored_schema.names
    ]
    if errors := missing_column_errors + find_type_conflicts(stored_schema, schema):
        raise SchemaMismatchError(
            f"{label} at {path} lacks the declared schema: {'; '.join(errors)}"
        )


def infer_schema(
    spark: SparkSession, path: str, every_file: bool = False
) -> StructType | None:
    """Infer the schema from one file, or merge all schemas if `every_file` is set. Return None if there are no files."""
    try:
        return spark.read.option("mergeSchema", every_file).parquet(path).schema
    except AnalysisException as error:
        if (
            error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            or "Unable to infer schema" in str(error)
        ):
            return None
        raise


def find_type_conflicts(
    stored_schema: StructType, expected_schema: StructType
) -> list[str]:
    """Return a message for each column that appears in both schemas with different types."""
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    return [
        f"{field.name} is stored as {stored_types[field.name]}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if field.name in stored_types
        and stored_types[field.name] != field.dataType.simpleString()
    ]


def _read_committed(
    spark: SparkSession,
    path: str,
    read_fn: Callable[[str], DataFrame],
    revision: Revision | None = None,
) -> DataFrame:
    """Read committed rows only. Commit metadata is fetched first, so the file listing includes all committed data."""
    revision = revision or revisions.current(spark, path)
    horizon_seconds = horizon.get_table_horizon(spark, path)
    df = reduce(DataFrame.union, map(read_fn, [path, *revision.row_folders(path)]))
    if revision.withdrawals:
        df = df.where(revision.keeps())
    return (
        df
        if horizon_seconds is None
        else df.where(
            F.col("window_start") < F.timestamp_seconds(F.lit(horizon_seconds))
        )
    )


def _resolve_partition_locations(
    spark: SparkSession, path: str, column: str
) -> dict[str, str]:
    """Map each partition to its base path: the table root, or the staging directory between a swap's two renames.

    The table is listed before and after the latest change directory, so a concurrent swap cannot hide a partition.
    """
    locations = dict.fromkeys(files.names(spark, path), path)
    if latest_change := max(
        files.names(spark, files.join(path, CHANGES_DIR)), default=None
    ):
        staging_dir, backup_dir = (
            files.join(path, CHANGES_DIR, latest_change, subdir)
            for subdir in (STAGED, RETIRED)
        )
        locations |= dict.fromkeys(
            set(files.names(spark, backup_dir)) & set(files.names(spark, staging_dir)),
            staging_dir,
        )
        locations |= dict.fromkeys(files.names(spark, path), path)
    return {
        name: base for name, base in locations.items() if name.startswith(f"{column}=")
    }


def _parse_partition_date(partition: str) -> date | None:
    value = partition.partition("=")[2]
    return date.fromisoformat(value) if re.fullmatch(_ISO_DATE_PATTERN, value) else None
