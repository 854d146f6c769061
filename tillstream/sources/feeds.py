"""Readers for the two event sources: landing files and a Kafka topic."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.config import LandingFormat, Settings
from tillstream.errors import ConfigurationError
from tillstream.sources.tables import (
    create_rate_limited_reader,
    read_table,
    require_path,
    resolve_stream_path,
    stream_table,
)


def read_landing(
    spark: SparkSession, path: str, landing_format: LandingFormat
) -> DataFrame:
    """Read raw landing lines with their source file and arrival time. Only the archive format has line numbers."""
    if landing_format == LandingFormat.LINE_ARCHIVE:
        return read_table(spark, path, schemas.RAW_LINES)
    return _to_raw_lines(spark.read.text(path))


def stream_landing(
    spark: SparkSession,
    path: str,
    landing_format: LandingFormat,
    max_files: int | None = None,
) -> DataFrame:
    """Read raw landing lines as a stream. See `read_landing`."""
    if landing_format == LandingFormat.LINE_ARCHIVE:
        return stream_table(spark, path, schemas.RAW_LINES, max_files)
    return _to_raw_lines(
        create_rate_limited_reader(spark, max_files).text(
            resolve_stream_path(spark, path)
        )
    )


def require_topic(spark: SparkSession, settings: Settings) -> None:
    if settings.topic_archive_path:
        require_path(spark, settings.topic_archive_path, "The topic archive")
    elif not settings.broker_servers:
        raise ConfigurationError(
            "set topic_archive_path or broker_servers to read the topic"
        )


def stream_topic(
    spark: SparkSession, settings: Settings, max_files: int | None = None
) -> DataFrame:
    """Stream topic records from a consumer's Parquet archive if configured, otherwise via Spark's Kafka connector."""
    if settings.topic_archive_path:
        return stream_table(
            spark, settings.topic_archive_path, schemas.TOPIC_RECORDS, max_files
        )
    try:
        return to_topic_records(
            spark.readStream.format("kafka").options(**kafka_options(settings)).load()
        )
    except AnalysisException as error:
        raise ConfigurationError(
            f"cannot read from Kafka; is spark-sql-kafka on the class path? {error}"
        ) from error


def kafka_options(settings: Settings) -> dict[str, str]:
    """Build Kafka source options. New streams start at the earliest offsets; restarts resume from the checkpoint."""
    options = {
        "kafka.bootstrap.servers": settings.broker_servers,
        "subscribe": settings.topics,
        "startingOffsets": "earliest",
    }
    if settings.max_records_per_trigger:
        options["maxOffsetsPerTrigger"] = str(settings.max_records_per_trigger)
    return options


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the topic archive schema."""
    column_mapping = {
        "partition": "partition_no",
        "offset": "msg_offset",
        "timestamp": "broker_ts",
        "key": "msg_key",
        "value": "msg_value",
    }
    return kafka_df.withColumnsRenamed(column_mapping).select(
        schemas.TOPIC_RECORDS.names
    )


def _to_raw_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.current_timestamp().alias("arrived_at"),
        F.col("value").alias("line_text"),
    )
