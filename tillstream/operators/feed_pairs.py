"""Batch and stream-stream joins of landing file lines to topic records with identical payloads."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.instants import HOUR, period_index, shift_timestamp
from tillstream.functions.keys import digest

MATCH_TOLERANCE = timedelta(minutes=10)

# A payload making up at least this fraction of a feed is a hot key; its rows are salted across this many buckets.
HOT_KEY_FRACTION = 0.01
HOT_KEY_SALT_BUCKETS = 64

_LINE_KEY = ("source_file", "line_no")
_ALL_HOURS = -(2**31)


@dataclass(frozen=True)
class HotTexts:
    """Hot keys per feed, as pairs of payload hash and the hour index at which salting starts.

    They affect only how the work is partitioned, never the join result.
    """

    in_lines: Sequence[Sequence[int]] = ()
    in_records: Sequence[Sequence[int]] = ()


def find_hot_keys(
    lines: DataFrame, records: DataFrame, start_hour: int = _ALL_HOURS
) -> HotTexts:
    """Find hot keys with a frequent-items sketch. Each feed has at most 1 / HOT_KEY_FRACTION of them."""
    hashes = lines.select(
        F.lit("in_lines").alias("feed"), F.xxhash64(_line_bytes()).alias("hash")
    ).union(records.select(F.lit("in_records"), F.xxhash64("msg_value")))
    top_k = F.call_function(
        "approx_top_k",
        F.col("hash"),
        F.lit(round(1 / HOT_KEY_FRACTION)),
        F.lit(round(20 / HOT_KEY_FRACTION)),
    )
    feed_stats = hashes.groupBy("feed").agg(
        top_k.alias("top"), F.count("*").alias("rows")
    )
    hot_keys = F.filter(
        "top",
        lambda entry: entry["count"]
        >= F.greatest(F.col("rows") * HOT_KEY_FRACTION, F.lit(HOT_KEY_SALT_BUCKETS)),
    )
    keys_by_feed = feed_stats.select("feed", hot_keys["item"]).collect()
    return HotTexts(
        **{feed: [[key, start_hour] for key in keys] for feed, keys in keys_by_feed}
    )


def update_hot_keys(known: HotTexts, lines: DataFrame, records: DataFrame) -> HotTexts:
    """Add hot keys from the last hour of data. New keys are salted only in future hour buckets that have no rows yet."""
    arrivals = lines.select("arrived_at").union(records.select("broker_ts"))
    (latest_arrival_sec,) = arrivals.agg(F.unix_seconds(F.max("arrived_at"))).first()
    if latest_arrival_sec is None:
        return known
    cutoff = shift_timestamp(F.timestamp_seconds(F.lit(latest_arrival_sec)), -HOUR)
    next_hour = (timedelta(seconds=latest_arrival_sec) + MATCH_TOLERANCE) // HOUR + 1
    lines = lines.where(F.col("arrived_at") > cutoff)
    records = records.where(F.col("broker_ts") > cutoff)
    recent = find_hot_keys(lines, records, next_hour)
    return HotTexts(
        *(
            list((dict(new) | dict(old)).items())
            for old, new in zip(astuple(known), astuple(recent))
        )
    )


def join_feeds(
    lines: DataFrame, records: DataFrame, hot_keys: HotTexts = HotTexts()
) -> DataFrame:
    """Join lines to distinct records with the same non-empty payload that arrived within `MATCH_TOLERANCE` of them."""
    return join_digests(digest_lines(lines), digest_records(records), hot_keys)


def digest_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and replace the text with a digest, keeping payloads out of shuffles and streaming state."""
    return _to_digests(lines, _line_bytes(), [*_LINE_KEY, "arrived_at"])


def digest_records(records: DataFrame) -> DataFrame:
    """Drop empty topic records and replace the payload with a digest."""
    return _to_digests(
        records, F.col("msg_value"), [*schemas.LOG_POSITION, "broker_ts"]
    )


def join_digests(
    lines: DataFrame,
    records: DataFrame,
    hot_keys: HotTexts,
    clock_offset: timedelta = timedelta(),
) -> DataFrame:
    """Like `join_feeds`, but for rows that already have digests. Streams need watermarks on `arrived_at` and `broker_ts`.

    Both timestamps may be shifted forward by `clock_offset`, which must be a whole number of hours.
    The join key includes the arrival hour, so a recurring payload is not compared across the full history.
    Rows with a hot key in one feed are salted, and the other feed's rows are replicated to every salt bucket.
    """
    candidate_hours = F.sequence(
        *(
            period_index(shift_timestamp("broker_ts", delta), HOUR)
            for delta in (-MATCH_TOLERANCE, MATCH_TOLERANCE)
        )
    )
    lines = lines.withColumn("hour", period_index("arrived_at", HOUR))
    records = records.withColumn("hour", F.explode(candidate_hours))
    left = _salt_hot_keys(
        lines, _LINE_KEY, hot_keys.in_lines, hot_keys.in_records, clock_offset
    )
    right = _salt_hot_keys(
        records,
        schemas.LOG_POSITION,
        hot_keys.in_records,
        hot_keys.in_lines,
        clock_offset,
    )
    tolerance = F.expr(f"INTERVAL {MATCH_TOLERANCE.total_seconds():.0f} SECONDS")
    join_conditions = [
        left.digest == right.digest,
        left.hour == right.hour,
        left.own_slice == right.visited_slice,
        left.visited_slice == right.own_slice,
        right.broker_ts >= left.arrived_at - tolerance,
        right.broker_ts <= left.arrived_at + tolerance,
    ]
    lead_ms = F.unix_millis("arrived_at") - F.unix_millis("broker_ts")
    return left.join(right, join_conditions).select(
        *_LINE_KEY, *schemas.LOG_POSITION, lead_ms.alias("topic_lead_ms")
    )


def _line_bytes() -> Column:
    return F.col("line_text").cast("binary")


def _to_digests(df: DataFrame, value: Column, columns: Sequence[str]) -> DataFrame:
    return df.where(F.length(value) > 0).select(
        *columns, digest(value).alias("digest"), F.xxhash64(value).alias("hash")
    )


def _salt_hot_keys(
    df: DataFrame,
    id_columns: Sequence[str],
    own_hot_keys: Sequence,
    other_hot_keys: Sequence,
    clock_offset: timedelta,
) -> DataFrame:
    def get_bucket_count(hot_keys: Sequence[Sequence[int]]) -> Column:
        start_hours = F.create_map(
            *(F.lit(value) for entry in hot_keys for value in entry)
        ).cast("map<long, long>")
        is_hot = F.col("hour") - clock_offset // HOUR >= F.try_element_at(
            start_hours, F.col("hash")
        )
        return F.when(is_hot, HOT_KEY_SALT_BUCKETS).otherwise(1)

    salt = F.pmod(F.hash(*id_columns), get_bucket_count(own_hot_keys))
    replica_salt = F.explode(F.sequence(F.lit(0), get_bucket_count(other_hot_keys) - 1))
    return df.select(
        "*", salt.alias("own_slice"), replica_salt.alias("visited_slice")
    ).drop("hash")
