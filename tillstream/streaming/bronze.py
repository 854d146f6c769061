"""The Bronze job: append-only ingestion of all incoming records, with typed columns and lineage metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.config import Feeds
from tillstream.lake import Lake
from tillstream.operators.bronze import decode_lines, decode_records
from tillstream.sources import feeds
from tillstream.sources.evolution import register_schema
from tillstream.sources.tables import require_path
from tillstream.streaming import dedup
from tillstream.streaming.flows import FileSink, Flow


def flows(lake: Lake) -> list[Flow]:
    """Build one flow per configured source, each with its own output directory and checkpoint."""
    flow_builders = {Feeds.FILES: from_files, Feeds.TOPIC: from_topic}
    return [
        build(lake)
        for source, build in flow_builders.items()
        if lake.settings.feeds in (source, Feeds.BOTH)
    ]


def from_files(lake: Lake) -> Flow:
    """Build the flow that ingests the landing directory."""
    require_path(lake.spark, lake.landing, "The landing folder")

    def build_stream(max_files: int | None) -> DataFrame:
        lines_df = feeds.stream_landing(
            lake.spark, lake.landing, lake.settings.landing_format, max_files
        )
        return _register_output_schema(
            decode_lines(lines_df, _get_event_schema(lake)), lake.bronze
        )

    return Flow(
        "bronze",
        build_stream,
        FileSink(lake.bronze),
        lake.bronze_checkpoint,
        variant="files",
        feeds_streams=True,
    )


def from_topic(lake: Lake) -> Flow:
    """Build the flow that ingests the topic.

    Spark reads each broker offset exactly once. A consumer's archive may repeat offsets, so it is deduplicated.
    """
    feeds.require_topic(lake.spark, lake.settings)

    def build_stream(max_files: int | None) -> DataFrame:
        records_df = feeds.stream_topic(lake.spark, lake.settings, max_files).drop(
            "msg_key"
        )
        deduped_df = (
            dedup.deduplicate_by_offset(records_df)
            if lake.settings.topic_archive_path
            else records_df
        )
        return _register_output_schema(
            decode_records(deduped_df, _get_event_schema(lake)), lake.topic_bronze
        )

    sink = FileSink(lake.topic_bronze)
    return Flow(
        "topic_bronze",
        build_stream,
        sink,
        lake.topic_checkpoint,
        variant="topic",
        feeds_streams=True,
    )


def _get_event_schema(lake: Lake) -> StructType:
    return schemas.EXTENDED_EVENT if lake.settings.extended_fields else schemas.EVENT


def _register_output_schema(df: DataFrame, path: str) -> DataFrame:
    register_schema(df.sparkSession, path, df.schema)
    return df
