"""Streaming sources over the lake's layers, for use by downstream jobs."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.lake import Lake
from tillstream.sources import files
from tillstream.sources.tables import require_table, stream_table
from tillstream.streaming import pairing


@dataclass(frozen=True, eq=False)
class TableStream:
    """A filtered union of Parquet directories. Call it with a per-batch file limit to get a streaming DataFrame."""

    spark: SparkSession
    folders: Sequence[str]
    schema: StructType
    condition: Column
    limit_factor: int = 1

    def __call__(self, max_files: int | None) -> DataFrame:
        file_limit = max_files and max_files * self.limit_factor
        dfs = (
            stream_table(self.spark, path, self.schema, file_limit)
            for path in self.folders
        )
        return reduce(
            DataFrame.union, (df.select(self.schema.names) for df in dfs)
        ).where(self.condition)

    def where(self, condition: Column) -> "TableStream":
        return replace(self, condition=self.condition & condition)

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the given source files as a batch DataFrame. Partition columns are null."""
        escaped_paths = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]
        return (
            self.spark.read.schema(self.schema)
            .parquet(*escaped_paths)
            .where(self.condition)
        )


def table_stream(
    spark: SparkSession, path: str, schema: StructType, label: str
) -> TableStream:
    """Return a stream over a table, failing fast if it is missing or lacks its declared columns."""
    require_table(spark, path, schema, label)
    return TableStream(spark, [path], schema, F.lit(True))


def bronze_stream(lake: Lake) -> TableStream:
    """Stream both Bronze directories, even if one is unused, so sources can be toggled on a running lake."""
    for unused_path in {lake.bronze, lake.topic_bronze} - set(lake.require_bronze()):
        files.make_dir(lake.spark, unused_path)
    return TableStream(
        lake.spark, [lake.bronze, lake.topic_bronze], schemas.BRONZE, F.lit(True)
    )


def silver_stream(lake: Lake) -> TableStream:
    """Stream the current revision of Silver.

    The Silver job writes one file per state partition per batch, so a reader with a low file limit would
    never catch up. The limit is therefore multiplied by Silver's state partition count.
    """
    events = table_stream(lake.spark, lake.silver, schemas.SILVER_CORE, "Silver")
    revision = lake.revision
    marker = pairing.read_marker(lake.spark, lake.silver)
    paths = [lake.silver, *revision.row_folders(lake.silver)]
    state_partitions = marker.state_partitions if marker else 1
    return replace(
        events.where(revision.keeps()), folders=paths, limit_factor=state_partitions
    )
