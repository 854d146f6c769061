"""Helpers for comparing Spark and DuckDB results, using Arrow to avoid local time zone conversion."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = (
    "raw_lines",
    "topic_records",
    "bronze_events",
    "bronze_clock_faults",
    "silver_events",
    "minute_metrics",
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')"
                )
        return connection.sql(statement).to_arrow_table()


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        sorted(table_to_rows(actual), key=_row_sort_key),
        sorted(table_to_rows(expected), key=_row_sort_key),
    ):
        assert all(map(_close, got, wanted)), f"{got} != {wanted}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _row_sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
