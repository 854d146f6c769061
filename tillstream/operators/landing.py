"""Line-level audits of the landing files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.instants import seconds_between
from tillstream.functions.json_text import field_types, is_blank, is_object
from tillstream.operators.running import running_sum
from tillstream.operators.skew import key_filter, with_group_totals
from tillstream.sources.workspace import materialize

# The JSON types that producers are expected to send for each field.
DECLARED_TYPES = {
    "event_id": ["string"],
    "event_ts": ["string"],
    "store_id": ["integer"],
    "sku": ["string"],
    "qty": ["integer"],
    "price": ["integer", "decimal"],
    "channel": ["string"],
}

LINE_NUMBERS_PER_BLOCK = 100_000

# Number of differently seeded 64-bit hashes in a file fingerprint.
FINGERPRINT_LANES = 4


def audit_files(lines: DataFrame) -> DataFrame:
    """Count blank, JSON object and malformed lines per file, and flag files truncated mid-object."""
    text = F.col("line_text")
    line_type = (
        F.when(is_blank(text), "blank")
        .when(is_object(text), "object")
        .otherwise("malformed")
    )
    is_truncated = (F.col("kind") == "malformed") & text.startswith("{")
    return (
        lines.withColumn("kind", line_type)
        .groupBy("source_file")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.count("*").alias("line_count"),
            *(
                F.count_if(F.col("kind") == name).alias(f"{name}_lines")
                for name in ("blank", "object", "malformed")
            ),
            (F.sum(F.octet_length(text)) + F.count("*")).alias("byte_count"),
            F.max(F.when(is_truncated, F.col("line_no")))
            .eqNullSafe(F.max("line_no"))
            .alias("cut_short"),
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Classify each field and JSON type pair as expected, missing, mistyped or unexpected.

    Also report each pair's line count and when it was first and last seen. There are few distinct schemas,
    so lines are aggregated by schema before the fields are exploded.
    """
    schema_counts = lines.groupBy(field_types(F.col("line_text")).alias("shape")).agg(
        F.count("*").alias("line_count"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    absent_fields = F.transform(
        F.array_except(F.lit(list(DECLARED_TYPES)), "shape.field"),
        lambda name: F.struct(name.alias("field"), F.lit("absent").alias("json_type")),
    )
    allowed_types = F.create_map(
        *(F.lit(part) for entry in DECLARED_TYPES.items() for part in entry)
    )[F.col("field")]
    status = (
        F.when(allowed_types.isNull(), "unexpected")
        .when(F.col("json_type").isin("absent", "null"), "missing")
        .when(F.array_contains(allowed_types, F.col("json_type")), "expected")
        .otherwise("mistyped")
    )
    return (
        schema_counts.select("*", F.inline(F.concat("shape", absent_fields)))
        .groupBy("field", "json_type")
        .agg(
            status.alias("status"),
            F.sum("line_count").alias("line_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file line for line, each paired with its original."""
    files = _fingerprint_files(lines).withColumn(
        "landing", F.struct("arrived_at", "source_file")
    )
    return (
        with_group_totals(
            files,
            ["fingerprint", "line_count"],
            "source_file",
            F.min,
            {"original": "landing"},
        )
        .where(F.col("source_file") != F.col("original.source_file"))
        .select(
            "source_file",
            F.col("original.source_file").alias("original_file"),
            "line_count",
            seconds_between("original.arrived_at", "arrived_at").alias(
                "resent_after_sec"
            ),
        )
    )


def _fingerprint_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with a hash of its lines and their positions.

    Line numbers almost always match positions. Only files that are not numbered consecutively from 1 have
    their line hashes shuffled and renumbered.
    """
    text_hashes = F.array(
        [F.xxhash64(F.lit(seed), "line_text") for seed in range(FINGERPRINT_LANES)]
    )
    hashed = lines.select(
        "source_file", "line_no", "arrived_at", text_hashes.alias("text_hashes")
    )
    by_line_no = materialize(_fingerprint_by_position(hashed, "line_no"))
    misnumbered = by_line_no.where("NOT numbered_from_one")
    if misnumbered.isEmpty():
        return by_line_no
    to_renumber = materialize(
        hashed.transform(key_filter(misnumbered, "source_file"))
    ).withColumn("one", F.lit(1))
    renumbered = running_sum(
        to_renumber,
        "one",
        "line_no",
        "place",
        LINE_NUMBERS_PER_BLOCK,
        by=["source_file"],
    )
    by_position = _fingerprint_by_position(renumbered, "place").where(
        "NOT numbered_from_one"
    )
    return materialize(by_line_no.where("numbered_from_one").union(by_position))


def _fingerprint_by_position(hashed: DataFrame, position_col: str) -> DataFrame:
    """Hash each line's text and position, then XOR the hashes so any task can aggregate any part of a file."""
    xor_aggs = [
        F.bit_xor(F.xxhash64(F.col("text_hashes")[i], position_col))
        for i in range(FINGERPRINT_LANES)
    ]
    return hashed.groupBy("source_file").agg(
        F.array(xor_aggs).alias("fingerprint"),
        F.count("*").alias("line_count"),
        F.min("arrived_at").alias("arrived_at"),
        ((F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))).alias(
            "numbered_from_one"
        ),
    )
