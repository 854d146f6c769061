"""Bronze ingestion from landing files and the topic, and audits of both feeds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators import landing, topic
from tillstream.operators.bronze import decode_lines
from tillstream.queries import sql_parts as sql
from tillstream.queries.inputs import (
    RAW_LINES,
    TOPIC_RECORDS,
    DataDir,
    lake_from_lines,
    create_scratch_lake,
)
from tillstream.sources.evolution import (
    append_with_schema_evolution,
    read_with_merged_schema,
)
from tillstream.streaming import bronze
from tillstream.streaming.flows import run_flows

# For lines arriving at or after this time, Bronze also stores the fields added by upgraded producers.
SCHEMA_WIDENED_AT = datetime(2025, 9, 13, tzinfo=UTC)


def _json_object_sql(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def _json_number_sql(path: str, sql_type: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    return f"if(json_type(doc, '$.{path}') IN ({json_types}), TRY_CAST(doc ->> '$.{path}' AS {sql_type}), NULL)"


_LINES_SQL = rf"(SELECT *, {_json_object_sql('line_text')} AS doc FROM raw_lines WHERE regexp_matches(line_text, '\S'))"

_RECORDS_SQL = f"""(
    SELECT *, {_json_object_sql("try(decode(msg_value))")} AS doc
    FROM (SELECT DISTINCT * FROM topic_records WHERE msg_value IS NOT NULL))"""

_EVENT_FIELDS_SQL = rf"""
    doc ->> 'event_id' AS event_id,
    CASE WHEN regexp_full_match(doc ->> 'event_ts', '[\d-]{{10}}[T ][\d:]{{8}}(\.\d+)?(Z|[+-][\d:]+)')
         THEN TRY_CAST(doc ->> 'event_ts' AS TIMESTAMPTZ)
         WHEN regexp_full_match(doc ->> 'event_ts', '[\d-]{{10}}[T ][\d:]{{8}}(\.\d+)?')
         THEN TRY_CAST((doc ->> 'event_ts') || 'Z' AS TIMESTAMPTZ) END AS event_ts,
    {_json_number_sql("store_id", "INT")} AS store_id, doc ->> 'sku' AS sku, {_json_number_sql("qty", "INT")} AS qty,
    {_json_number_sql("price", "DOUBLE")} AS price, doc ->> 'channel' AS channel"""


def bronze_ingest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse the raw lines in batch mode to preview Bronze without writing it."""
    return decode_lines(RAW_LINES.read(spark, data_dir)).select(schemas.BRONZE.names)


BRONZE_INGEST_SQL = f"""
SELECT {_EVENT_FIELDS_SQL}, arrived_at AS _ingest_ts, source_file AS _source_file FROM {_LINES_SQL}"""


def bronze_ingest_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream the raw lines into Bronze and return one typed row per non-blank line."""
    lake = lake_from_lines(spark, data_dir)
    run_flows(lake, [bronze.from_files(lake)])
    return lake.read_bronze()


BRONZE_INGEST_STREAM_SQL = BRONZE_INGEST_SQL


def topic_ingest_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream the topic into Bronze and return one typed row per offset with a non-null value."""
    lake = create_scratch_lake(spark, topic_archive_path=TOPIC_RECORDS.path(data_dir))
    run_flows(lake, [bronze.from_topic(lake)])
    return read_with_merged_schema(spark, lake.topic_bronze).select(
        *schemas.LOG_POSITION, *schemas.EVENT.names, "_ingest_ts"
    )


TOPIC_INGEST_STREAM_SQL = f"""
SELECT topic, partition_no, msg_offset, {_EVENT_FIELDS_SQL}, broker_ts AS _ingest_ts FROM {_RECORDS_SQL}"""


def bronze_schema_evolution(
    spark: SparkSession, data_dir: DataDir, widened_at: datetime = SCHEMA_WIDENED_AT
) -> DataFrame:
    """Write earlier lines with the original schema and later ones with the extended schema, then merge on read."""
    lines_df = RAW_LINES.read(spark, data_dir)
    bronze_path = create_scratch_lake(spark).bronze
    before_schema_change = F.col("arrived_at") < widened_at
    append_with_schema_evolution(
        decode_lines(lines_df.where(before_schema_change)), bronze_path
    )
    append_with_schema_evolution(
        decode_lines(lines_df.where(~before_schema_change), schemas.EXTENDED_EVENT),
        bronze_path,
    )
    return read_with_merged_schema(spark, bronze_path).selectExpr(
        "_source_file AS source_file",
        "_line_no AS line_no",
        "event_id",
        "currency",
        "discount",
        "device.kind AS device_kind",
        "device.build AS device_build",
        "tags",
    )


BRONZE_SCHEMA_EVOLUTION_SQL = f"""
SELECT source_file, line_no, event_id, doc ->> 'currency' AS currency, {_json_number_sql("discount", "DOUBLE")} AS discount,
       doc ->> '$.device.kind' AS device_kind, {_json_number_sql("device.build", "INT")} AS device_build,
       if(json_type(doc, '$.tags') = 'ARRAY', doc ->> '$.tags[*]', NULL) AS tags
FROM (SELECT source_file, line_no, doc ->> 'event_id' AS event_id,
             if(arrived_at >= TIMESTAMPTZ '{SCHEMA_WIDENED_AT}', doc, NULL) AS doc
      FROM {_LINES_SQL})"""


def schema_drift_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each observed field and JSON type, whether it matches the declared schema, and when it was seen."""
    return landing.detect_schema_drift(RAW_LINES.read(spark, data_dir))


SCHEMA_DRIFT_REPORT_SQL = rf"""
WITH declared(field, types) AS (
    VALUES ('event_id', ['string']), ('event_ts', ['string']), ('store_id', ['integer']), ('sku', ['string']),
           ('qty', ['integer']), ('price', ['integer', 'decimal']), ('channel', ['string'])),
fields AS (
    SELECT arrived_at, doc, unnest(list_distinct(json_keys(doc) || (SELECT list(field) FROM declared))) AS field
    FROM {_LINES_SQL} WHERE doc IS NOT NULL),
typed AS (
    SELECT arrived_at, field, json_type(doc, '/' || field) AS found,
           CASE WHEN found IS NULL THEN 'absent' WHEN found = 'VARCHAR' THEN 'string'
                WHEN found IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(found)
                WHEN regexp_full_match(doc ->> ('/' || field), '-?\d+') THEN 'integer' ELSE 'decimal' END AS json_type
    FROM fields)
SELECT field, json_type,
       CASE WHEN types IS NULL THEN 'unexpected' WHEN json_type IN ('absent', 'null') THEN 'missing'
            WHEN list_contains(types, json_type) THEN 'expected' ELSE 'mistyped' END AS status,
       count(*) AS line_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM typed LEFT JOIN declared USING (field) GROUP BY ALL"""


def landing_file_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count blank, JSON object and malformed lines per landing file, and flag files read while partially written."""
    return landing.audit_files(RAW_LINES.read(spark, data_dir))


LANDING_FILE_AUDIT_SQL = rf"""
SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS line_count, {sql.count_if("blank")} AS blank_lines,
       count(doc) AS object_lines, {sql.count_if("NOT blank AND doc IS NULL")} AS malformed_lines,
       sum(strlen(line_text) + 1)::BIGINT AS byte_count,
       arg_max(doc IS NULL AND starts_with(line_text, '{{'), line_no) AS cut_short
FROM (SELECT *, NOT regexp_matches(line_text, '\S') AS blank, {_json_object_sql("line_text")} AS doc FROM raw_lines)
GROUP BY source_file"""


def resent_files(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find landing files that duplicate an earlier file under a new name, which filename-based tracking misses."""
    return landing.find_resent_files(RAW_LINES.read(spark, data_dir))


RESENT_FILES_SQL = f"""
SELECT source_file, first_value(source_file) OVER copies AS original_file, len(content) AS line_count,
       {sql.seconds_between("first_value(arrived) OVER copies", "arrived")} AS resent_after_sec
FROM (SELECT source_file, min(arrived_at) AS arrived, list(line_text ORDER BY line_no) AS content
      FROM raw_lines GROUP BY source_file)
WINDOW copies AS (PARTITION BY content ORDER BY arrived, source_file)
QUALIFY source_file <> original_file"""


def topic_offset_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report offset gaps, duplicate reads and the offset to resume from for each topic partition."""
    return topic.audit_offsets(TOPIC_RECORDS.read(spark, data_dir))


TOPIC_OFFSET_AUDIT_SQL = f"""
SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
       count(DISTINCT msg_offset) AS records, count(*) - records AS reread_rows,
       sum(skipped)::BIGINT AS missing_offsets, {sql.count_if("skipped > 0")} AS holes, max(skipped) AS longest_hole
FROM (SELECT *, greatest(0, msg_offset - lag(msg_offset) OVER log - 1) AS skipped
      FROM topic_records WINDOW log AS (PARTITION BY topic, partition_no ORDER BY msg_offset))
GROUP BY topic, partition_no"""


def feed_migration_reconcile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find events whose delivery counts differ between the file and topic feeds, as a check before cutover."""
    return topic.reconcile_feeds(
        RAW_LINES.read(spark, data_dir), TOPIC_RECORDS.read(spark, data_dir)
    )


FEED_MIGRATION_RECONCILE_SQL = f"""
SELECT doc ->> 'event_id' AS event_id, {sql.count_if("in_file")} AS file_copies,
       {sql.count_if("NOT in_file")} AS topic_copies,
       CASE WHEN topic_copies = 0 THEN 'files_only' WHEN file_copies = 0 THEN 'topic_only'
            ELSE 'count_differs' END AS status,
       min(seen) AS first_seen
FROM (SELECT doc, arrived_at AS seen, true AS in_file FROM {_LINES_SQL}
      UNION ALL SELECT doc, broker_ts, false FROM {_RECORDS_SQL})
WHERE json_type(doc, '$.event_id') = 'VARCHAR'
GROUP BY 1 HAVING file_copies <> topic_copies"""
