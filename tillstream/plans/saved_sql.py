"""Run saved Spark SQL files against the Gold tables."""

import logging
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame

from tillstream.errors import MissingInputError
from tillstream.lake import Lake
from tillstream.operators.gold import GOLD_TABLES
from tillstream.sources import files

logger = logging.getLogger(__name__)

_BUNDLED_SQL_DIR = resources.files(__package__) / "saved"


def list_bundled_reports() -> list[str]:
    """Return the names of the reports bundled with the library."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _BUNDLED_SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def run_saved_sql(lake: Lake, report: str) -> DataFrame:
    """Run a bundled report by name, or any SQL file by path.

    Each existing Gold table is registered as a temporary view under its own name, such as `metrics_per_minute`.
    """
    statement = _read_statement(report)
    for table in GOLD_TABLES:
        if files.exists(lake.spark, lake.gold(table)):
            lake.read_gold(table).createOrReplaceTempView(table.name)
        else:
            lake.spark.catalog.dropTempView(table.name)
    logger.info("running the saved report %s", report)
    return lake.spark.sql(statement)


def _read_statement(report: str) -> str:
    if report in list_bundled_reports():
        return (_BUNDLED_SQL_DIR / f"{report}.sql").read_text(encoding="utf-8")
    if Path(report).is_file():
        return Path(report).read_text(encoding="utf-8")
    raise MissingInputError(
        f"{report} is neither an SQL file nor one of the reports {', '.join(list_bundled_reports())}"
    )
