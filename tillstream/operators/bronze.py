"""Decode landing file lines and topic records into typed Bronze rows, in batch or streaming mode.

Malformed input is never rejected. Missing, mistyped or unparseable fields become null, and text that
is not a complete JSON object yields a row of nulls; Silver quarantines these rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tillstream import schemas
from tillstream.functions.instants import parse_instant
from tillstream.functions.json_text import (
    is_blank,
    parse_json_object,
    get_strict_field,
    try_decode_utf8,
)

# Original payload bytes, retained only when a required field could not be parsed.
RAW_PAYLOAD = "_raw_payload"

# Prefix of `_source_file` for rows ingested from the topic.
TOPIC_SCHEME = "topic://"


def feed() -> Column:
    """Return the source feed of a Bronze or Silver row: `files` or `topic`."""
    return F.when(F.col("_source_file").startswith(TOPIC_SCHEME), "topic").otherwise(
        "files"
    )


def decode_lines(lines: DataFrame, schema: StructType = schemas.EVENT) -> DataFrame:
    """Decode each non-blank line into a Bronze row, preserving line numbers if present."""
    text = F.col("line_text")
    lineage = [
        F.col("arrived_at").alias("_ingest_ts"),
        F.col("source_file").alias("_source_file"),
    ]
    if "line_no" in lines.columns:
        lineage.append(F.col("line_no").alias("_line_no"))
    return _decode(
        lines.where(~is_blank(text)), text, text.cast("binary"), schema, lineage
    )


def decode_records(records: DataFrame, schema: StructType = schemas.EVENT) -> DataFrame:
    """Decode each record with a non-null value into a Bronze row, using its topic and partition as `_source_file`."""
    value = F.col("msg_value")
    lineage = [
        F.col("broker_ts").alias("_ingest_ts"),
        F.concat(F.lit(TOPIC_SCHEME), F.concat_ws("/", "topic", "partition_no")).alias(
            "_source_file"
        ),
        *map(F.col, schemas.LOG_POSITION),
    ]
    return _decode(
        records.where(value.isNotNull()), try_decode_utf8(value), value, schema, lineage
    )


def _decode(
    df: DataFrame,
    text: Column,
    payload: Column,
    schema: StructType,
    lineage: list[Column],
) -> DataFrame:
    ts_fields = {field.name for field in schema if field.dataType == TimestampType()}
    json_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in ts_fields else f
            for f in schema
        ]
    )
    parsed = F.col("_sent")
    values = (
        (
            parse_instant(parsed[f.name])
            if f.name in ts_fields
            else get_strict_field(text, parsed, f)
        )
        for f in schema
    )
    typed_columns = [value.alias(name) for value, name in zip(values, schema.names)]
    is_incomplete = F.greatest(*map(F.isnull, schemas.EVENT.names))
    return (
        df.withColumn("_sent", parse_json_object(text, json_schema))
        .select(*typed_columns, *lineage, payload.alias(RAW_PAYLOAD))
        .withColumn(RAW_PAYLOAD, F.when(is_incomplete, F.col(RAW_PAYLOAD)))
    )
