"""Additive schema evolution for Parquet tables.

The merged schema is stored in a metadata file in the table directory, so readers do not have to open every
Parquet footer. Existing files are never rewritten; their missing columns are read as null.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillstream.errors import MissingInputError, SchemaMismatchError
from tillstream.sources import files, writers
from tillstream.sources.tables import read_table, infer_schema

_SCHEMA_FILE = "_schema.json"


def merge_schemas(
    stored: StructType, incoming: StructType, prefix: str = ""
) -> StructType:
    """Append new fields to the stored schema, recursing into structs. Reject changes to a field's type or name case."""
    merged = {field.name.lower(): field for field in stored}
    for field in incoming:
        existing = merged.setdefault(field.name.lower(), field)
        old_type = existing.dataType
        new_type = field.dataType
        if existing.name != field.name:
            raise SchemaMismatchError(
                f"{prefix}{field.name} differs from {prefix}{existing.name} only in case"
            )
        if isinstance(old_type, StructType) and isinstance(new_type, StructType):
            merged[field.name.lower()] = StructField(
                field.name, merge_schemas(old_type, new_type, f"{prefix}{field.name}.")
            )
        elif old_type.simpleString() != new_type.simpleString():
            raise SchemaMismatchError(
                f"{prefix}{field.name} is stored as {old_type.simpleString()}"
                f" and cannot become {new_type.simpleString()}"
            )
    return StructType(list(merged.values())).toNullable()


def register_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Merge `schema` into the table's registered schema. Call this before appending rows with that schema."""
    registered_schema = _read_registered_schema(spark, path)
    merged_schema = merge_schemas(
        registered_schema or _infer_merged_schema(spark, path) or StructType(), schema
    )
    if merged_schema != registered_schema:
        files.write_text_atomic(
            spark, files.join(path, _SCHEMA_FILE), merged_schema.json()
        )


def append_with_schema_evolution(df: DataFrame, path: str) -> None:
    """Append rows that may have more or fewer columns than the table."""
    register_schema(df.sparkSession, path, df.schema)
    writers.append(df, path)


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a table using the merged schema of all its files."""
    schema = _read_registered_schema(spark, path) or _infer_merged_schema(spark, path)
    if schema is None:
        raise MissingInputError(f"nothing has been written to {path}")
    return read_table(spark, path, schema)


def _read_registered_schema(spark: SparkSession, path: str) -> StructType | None:
    schema_json = files.read_text(spark, files.join(path, _SCHEMA_FILE))
    return StructType.fromJson(json.loads(schema_json)) if schema_json else None


def _infer_merged_schema(spark: SparkSession, path: str) -> StructType | None:
    return (
        infer_schema(spark, path, every_file=True)
        if files.has_data(spark, path)
        else None
    )
