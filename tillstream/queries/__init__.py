"""Built-in jobs and reports, each a function that takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` is a directory of `<name>.parquet` tables, or a mapping of table names to paths. Inputs are read-only:
jobs that write output use a new directory in the session's shared workspace.

Where a query can be expressed in plain SQL, an adjacent `<QUERY NAME>_SQL` constant provides a DuckDB reference
implementation that is not optimized for scale. The tests compare each query against its reference SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.queries import (
    cleaning,
    estimates,
    gold,
    ingestion,
    live,
    monitoring,
    operations,
    quality,
    sales,
    serving,
    timeliness,
)
from tillstream.queries.inputs import DataDir

Query = Callable[[SparkSession, DataDir], DataFrame]

_QUERY_MODULES = (
    ingestion,
    cleaning,
    quality,
    gold,
    serving,
    operations,
    live,
    timeliness,
    monitoring,
    sales,
    estimates,
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
