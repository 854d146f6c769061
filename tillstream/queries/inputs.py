"""Input table definitions and path resolution for queries."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.config import LandingFormat, Settings
from tillstream.errors import MissingInputError
from tillstream.lake import Lake
from tillstream.operators.gold import METRICS
from tillstream.sources import files
from tillstream.sources.tables import read_table
from tillstream.sources.workspace import allocate_scratch_dir

DataDir = str | Mapping[str, str]


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: StructType

    def path(self, data_dir: DataDir) -> str:
        if not isinstance(data_dir, Mapping):
            return files.join(str(data_dir), f"{self.name}.parquet")
        if self.name not in data_dir:
            raise MissingInputError(f"no path is configured for the table {self.name}")
        return data_dir[self.name]

    def read(self, spark: SparkSession, data_dir: DataDir) -> DataFrame:
        paths = [self.path(data_dir), self.topic_path(data_dir)]
        return reduce(
            DataFrame.union,
            (read_table(spark, path, self.schema) for path in paths if path),
        )

    def topic_path(self, data_dir: DataDir) -> str | None:
        """Return the path to this table's rows ingested from the topic, or None if not configured."""
        return (
            data_dir.get(f"topic_{self.name}")
            if isinstance(data_dir, Mapping)
            else None
        )


RAW_LINES = InputTable("raw_lines", schemas.RAW_LINES)
TOPIC_RECORDS = InputTable("topic_records", schemas.TOPIC_RECORDS)
BRONZE_EVENTS = InputTable("bronze_events", schemas.BRONZE)
BRONZE_CLOCK_FAULTS = InputTable("bronze_clock_faults", schemas.BRONZE)
SILVER_EVENTS = InputTable("silver_events", schemas.SILVER_CORE)
MINUTE_METRICS = InputTable("minute_metrics", schemas.METRICS_PER_MINUTE)


def get_table_paths(lake: Lake) -> dict[str, str]:
    """Return a lake's table paths as a `data_dir` mapping. Source feeds are included only if they are archived."""
    paths = {SILVER_EVENTS.name: lake.silver, MINUTE_METRICS.name: lake.gold(METRICS)}
    for table in (BRONZE_EVENTS, BRONZE_CLOCK_FAULTS):
        paths |= zip([table.name, f"topic_{table.name}"], lake.bronze_folders())
    if lake.settings.landing_format == LandingFormat.LINE_ARCHIVE:
        paths[RAW_LINES.name] = lake.landing
    if lake.settings.topic_archive_path:
        paths[TOPIC_RECORDS.name] = lake.settings.topic_archive_path
    return paths


def create_scratch_lake(spark: SparkSession, **settings: object) -> Lake:
    """Create an empty lake in the shared workspace."""
    root = allocate_scratch_dir(spark, "lake")
    return Lake(spark, Settings(root=root, **settings), root)


def lake_from_feeds(spark: SparkSession, data_dir: DataDir) -> Lake:
    """Create a scratch lake that ingests from the archived raw lines and topic records."""
    return lake_from_lines(spark, data_dir).with_settings(
        topic_archive_path=TOPIC_RECORDS.path(data_dir)
    )


def lake_from_lines(spark: SparkSession, data_dir: DataDir) -> Lake:
    return create_scratch_lake(
        spark,
        landing_path=RAW_LINES.path(data_dir),
        landing_format=LandingFormat.LINE_ARCHIVE,
    )


def lake_from_bronze(spark: SparkSession, data_dir: DataDir) -> Lake:
    bronze_path = BRONZE_EVENTS.path(data_dir)
    topic_bronze_path = BRONZE_EVENTS.topic_path(data_dir)
    return create_scratch_lake(
        spark, bronze_path=bronze_path, topic_bronze_path=topic_bronze_path
    )


def lake_from_silver(spark: SparkSession, data_dir: DataDir) -> Lake:
    return create_scratch_lake(spark, silver_path=SILVER_EVENTS.path(data_dir))
