"""Schemas for all feeds and tables. Partition columns come last, matching the order in which Spark reads them."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_LINES = _build_schema(
    source_file=StringType(),
    line_no=LongType(),
    arrived_at=TimestampType(),
    line_text=StringType(),
)

TOPIC_RECORDS = _build_schema(
    topic=StringType(),
    partition_no=IntegerType(),
    msg_offset=LongType(),
    broker_ts=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

# The seven fields that every producer sends.
EVENT = _build_schema(
    event_id=StringType(),
    event_ts=TimestampType(),
    store_id=IntegerType(),
    sku=StringType(),
    qty=IntegerType(),
    price=DoubleType(),
    channel=StringType(),
)

# Event schema used by upgraded producers.
EXTENDED_EVENT = _build_schema(
    EVENT,
    currency=StringType(),
    discount=DoubleType(),
    device=_build_schema(kind=StringType(), build=IntegerType()),
    tags=ArrayType(StringType()),
)

BRONZE = _build_schema(EVENT, _ingest_ts=TimestampType(), _source_file=StringType())

_ENRICHED = _build_schema(
    BRONZE,
    _run_id=StringType(),
    _job_version=StringType(),
    event_hour=IntegerType(),
    processing_delay_sec=LongType(),
    delay_bucket=StringType(),
)

SILVER = _build_schema(
    _ENRICHED,
    dedup_comp_key=StringType(),
    ingest_date=DateType(),
    event_date=DateType(),
)

# Columns common to all Silver tables: data written before the content key was added lacks that column.
SILVER_CORE = StructType([field for field in SILVER if field.name != "dedup_comp_key"])

QUARANTINE = _build_schema(_ENRICHED, event_date=DateType(), ingest_date=DateType())

_WINDOW = _build_schema(window_start=TimestampType(), window_end=TimestampType())

EVENTS_PER_MINUTE = _build_schema(
    _WINDOW, events_count=LongType(), window_date=DateType()
)

DELAY_BUCKETS_PER_MINUTE = _build_schema(
    _WINDOW, delay_bucket=StringType(), events_count=LongType(), window_date=DateType()
)

LATENCY_PERCENTILES_PER_MINUTE = _build_schema(
    _WINDOW,
    p50_delay_sec=LongType(),
    p90_delay_sec=LongType(),
    p99_delay_sec=LongType(),
    window_date=DateType(),
)

METRICS_PER_MINUTE = _build_schema(
    _WINDOW,
    events_valid_count=LongType(),
    avg_processing_delay_sec=DoubleType(),
    p95_processing_delay_sec=LongType(),
    latest_event_ts_seen=TimestampType(),
    computed_at=TimestampType(),
    window_date=DateType(),
)

# An order's payload columns, excluding its event ID.
CONTENT_COLUMNS = ("event_ts", "store_id", "sku", "qty", "price", "channel")

# Columns that uniquely identify a record in the broker's log.
LOG_POSITION = ("topic", "partition_no", "msg_offset")
