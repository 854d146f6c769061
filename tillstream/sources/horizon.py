"""Atomic commits across tables whose time windows are written together.

The tables share a metadata file holding their commit *horizon* in epoch seconds. Readers only see windows that
start before the horizon, and the writer advances it after writing to all tables.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.sources import files

_HORIZON_LINK_FILE = "_horizon_file"

# Sentinel value earlier than any window start.
_INITIAL_HORIZON = -(10**12)


def link_tables(spark: SparkSession, tables: Sequence[str], horizon_file: str) -> None:
    """Link tables to a horizon file. A sibling file is linked by relative path, so it can move with the table."""
    folder, name = horizon_file.rsplit("/", 1)
    for table in tables:
        if _resolve_horizon_file(spark, table) is None:
            files.write_text(
                spark,
                files.join(table, _HORIZON_LINK_FILE),
                name if _parent(table) == folder else horizon_file,
            )


def get_table_horizon(spark: SparkSession, table: str) -> int | None:
    """Return the table's commit horizon, or None if it has none, in which case all rows are visible."""
    horizon_file = _resolve_horizon_file(spark, table)
    return (
        None
        if horizon_file is None
        else int(files.read_text(spark, horizon_file) or _INITIAL_HORIZON)
    )


def advance(spark: SparkSession, table: str, epoch_second: int) -> None:
    """Commit windows starting before `epoch_second` in all tables sharing this horizon. The horizon never decreases."""
    current_horizon = get_table_horizon(spark, table)
    if current_horizon is not None and current_horizon < epoch_second:
        files.write_text_atomic(
            spark, _resolve_horizon_file(spark, table), str(epoch_second)
        )


def _resolve_horizon_file(spark: SparkSession, table: str) -> str | None:
    link = files.read_text(spark, files.join(table, _HORIZON_LINK_FILE))
    if not link:
        return None
    return link if "/" in link else files.join(_parent(table), link)


def _parent(path: str) -> str:
    return path.rstrip("/").rpartition("/")[0]
