"""Offset audits of the message topic and reconciliation against the landing files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.json_text import get_string_field, try_decode_utf8

_PARTITION_KEY = ("topic", "partition_no")

# Each bitmask packs 2**6 offsets, and a single task sorts the masks of at most 2**24 offsets.
_MASK_BITS = 6
_BLOCK_BITS = 24


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report consumed, duplicate and missing offsets per topic partition, and the offset to resume from."""
    spans = _build_offset_spans(records).withColumn(
        "block", F.shiftright("first_offset", _BLOCK_BITS)
    )
    partitions = _merge_spans(
        _merge_spans(spans, [*_PARTITION_KEY, "block"]), _PARTITION_KEY
    )
    first_offset = F.col("first_offset")
    next_offset = F.col("next_offset")
    distinct_count = F.col("records")
    return partitions.select(
        *_PARTITION_KEY,
        first_offset,
        next_offset,
        distinct_count,
        (F.col("rows") - distinct_count).alias("reread_rows"),
        (next_offset - first_offset - distinct_count).alias("missing_offsets"),
        "holes",
        "longest_hole",
    )


def reconcile_feeds(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return the event IDs whose counts differ between the files and the topic. A reread record counts once."""
    file_events = lines.select(
        get_string_field(F.col("line_text"), "event_id").alias("event_id"),
        F.col("arrived_at").alias("seen_at"),
        F.lit(True).alias("in_file"),
    )
    event_id = get_string_field(try_decode_utf8(F.col("msg_value")), "event_id").alias(
        "event_id"
    )
    topic_events = (
        records.select(*schemas.LOG_POSITION, event_id, "broker_ts")
        .distinct()
        .select("event_id", "broker_ts", F.lit(False))
    )
    # Payloads without an ID count toward neither feed and so drop out. A filter would parse them twice.
    has_id = F.col("event_id").isNotNull()
    in_file = F.col("in_file")
    file_copies = F.count_if(has_id & in_file)
    topic_copies = F.count_if(has_id & ~in_file)
    status = (
        F.when(topic_copies == 0, "files_only")
        .when(file_copies == 0, "topic_only")
        .otherwise("count_differs")
    )
    return (
        file_events.union(topic_events)
        .groupBy("event_id")
        .agg(
            file_copies.alias("file_copies"),
            topic_copies.alias("topic_copies"),
            status.alias("status"),
            F.min("seen_at").alias("first_seen"),
        )
        .where(F.col("file_copies") != F.col("topic_copies"))
    )


def _build_offset_spans(records: DataFrame) -> DataFrame:
    """Summarize each range of 64 offsets. Packing them into a bitmask shrinks the only large shuffle by that factor."""
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod("msg_offset", F.lit(2**_MASK_BITS)).cast("int"),
    )
    base_offset = F.shiftleft(F.shiftright("msg_offset", _MASK_BITS), _MASK_BITS)
    masks = records.groupBy(*_PARTITION_KEY, base_offset.alias("base")).agg(
        F.bit_or(bit).alias("mask"), F.count("*").alias("rows")
    )
    bit_string = F.reverse(F.bin("mask"))
    gap_lengths = F.transform(
        F.regexp_extract_all(bit_string, F.lit("1(0+)")), lambda zeros: F.length(zeros)
    )
    return masks.select(
        *_PARTITION_KEY,
        (F.col("base") + F.instr(bit_string, "1") - 1).alias("first_offset"),
        (F.col("base") + F.length(bit_string)).alias("next_offset"),
        F.bit_count("mask").alias("records"),
        "rows",
        F.size(gap_lengths).alias("holes"),
        F.array_max(gap_lengths).alias("longest_hole"),
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the spans of each group into one, including the offset gaps between them."""
    previous_end = F.lag("next_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        spans.withColumn("skipped", F.zeroifnull(F.col("first_offset") - previous_end))
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("next_offset").alias("next_offset"),
            F.sum("records").alias("records"),
            F.sum("rows").alias("rows"),
            (F.sum("holes") + F.count_if(F.col("skipped") > 0)).alias("holes"),
            F.max(F.greatest("longest_hole", "skipped")).alias("longest_hole"),
        )
    )
