"""Storage layout and table readers for one deployment."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from tillstream import schemas
from tillstream.config import Settings
from tillstream.functions import rules
from tillstream.operators.gold import METRICS, GoldTable
from tillstream.sources import files, revisions, versions
from tillstream.sources.revisions import Revision
from tillstream.sources.tables import read_table, require_table


@dataclass(frozen=True)
class Lake:
    """Storage paths shared by the jobs.

    Landing, Bronze and readmissions always stay under the root. All derived data, including checkpoints, is stored
    in the `build` directory: initially the root, then a new directory after each cold replay. Within a build, data
    downstream of Silver gets new directories for each Silver revision. Repairs operate on a `draft` revision.
    """

    spark: SparkSession
    settings: Settings
    build: str
    draft: Revision | None = None

    @classmethod
    def open(cls, spark: SparkSession, settings: Settings) -> "Lake":
        """Open the lake at the most recently published build."""
        root_lake = cls(spark, settings, settings.root)
        return replace(
            root_lake,
            build=versions.get_current_path(spark, root_lake.rebuilds) or settings.root,
        )

    def with_settings(self, **overrides: object) -> "Lake":
        return replace(self, settings=replace(self.settings, **overrides))

    @property
    def landing(self) -> str:
        return self.settings.landing_path or files.join(self.settings.root, "landing")

    @property
    def bronze(self) -> str:
        return self.settings.bronze_path or files.join(self.settings.root, "bronze")

    @property
    def topic_bronze(self) -> str:
        """Bronze path for topic data, kept separate because two streams cannot append to the same directory."""
        return self.settings.topic_bronze_path or files.join(
            self.settings.root, "topic_bronze"
        )

    @property
    def bronze_checkpoint(self) -> str:
        return replace(self, build=self.settings.root).checkpoint("bronze")

    @property
    def topic_checkpoint(self) -> str:
        return replace(self, build=self.settings.root).checkpoint("topic_bronze")

    @property
    def readmissions(self) -> str:
        return files.join(self.settings.root, "readmissions")

    @property
    def rebuilds(self) -> str:
        return files.join(self.settings.root, "rebuilds")

    @property
    def silver(self) -> str:
        return self.settings.silver_path or files.join(self.build, "silver")

    @property
    def quarantine(self) -> str:
        return self.settings.quarantine_path or files.join(self.build, "quarantine")

    @property
    def progress(self) -> str:
        return files.join(self.build, "progress")

    @property
    def revision(self) -> Revision:
        return self.draft or revisions.current(self.spark, self.silver)

    def revised(self, name: str) -> str:
        """Suffix the name of a Silver-derived resource with the current Silver revision name, if any."""
        return "-".join(filter(None, [name, self.revision.name]))

    @property
    def gold_folder(self) -> str:
        return self.settings.gold_path or files.join(self.build, self.revised("gold"))

    def gold(self, table: GoldTable) -> str:
        if table is METRICS and self.settings.metrics_path:
            return self.settings.metrics_path
        return files.join(self.gold_folder, table.name)

    def monitor(self, name: str) -> str:
        return files.join(self.build, "monitors", name)

    def checkpoint(self, stream_name: str) -> str:
        return files.join(
            self.settings.checkpoint_path or files.join(self.build, "checkpoints"),
            stream_name,
        )

    def accepts(self) -> Column:
        """Return the condition for loading a Bronze row into Silver. Rows that fail it belong in quarantine."""
        return rules.is_valid(self.settings.max_clock_lead_sec)

    def bronze_folders(self) -> list[str]:
        """Return the Bronze paths that exist, falling back to the file ingestion path if there are none."""
        return [
            path
            for path in (self.bronze, self.topic_bronze)
            if files.exists(self.spark, path)
        ] or [self.bronze]

    def require_bronze(self) -> list[str]:
        """Validate and return `bronze_folders`. Raises if none exists or any is missing declared columns."""
        for path in (paths := self.bronze_folders()):
            require_table(self.spark, path, schemas.BRONZE, "Bronze")
        return paths

    def read_bronze(self) -> DataFrame:
        dfs = (
            read_table(self.spark, path, schemas.BRONZE)
            for path in self.bronze_folders()
        )
        return reduce(DataFrame.union, dfs)

    def read_readmissions(self) -> DataFrame:
        if not files.exists(self.spark, self.readmissions):
            return self.spark.read.schema(schemas.BRONZE).parquet()
        return read_table(self.spark, self.readmissions, schemas.BRONZE)

    def read_silver(self) -> DataFrame:
        return read_table(self.spark, self.silver, schemas.SILVER, self.draft)

    def read_quarantine(self) -> DataFrame:
        return read_table(self.spark, self.quarantine, schemas.QUARANTINE)

    def read_gold(self, table: GoldTable) -> DataFrame:
        return read_table(self.spark, self.gold(table), table.schema)
