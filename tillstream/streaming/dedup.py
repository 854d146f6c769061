"""Streaming deduplication. Events come from a `TimedInput`, whose watermark drops late rows."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators.windows import STREAM_CLOCK

# Pickle the UDF by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def by_event_id(events: DataFrame) -> DataFrame:
    """Deduplicate by event ID over the whole stream. State grows without bound as new IDs arrive."""
    deduped_df = pre_deduplicate(events, ["event_id"], "event_ts").dropDuplicates(
        ["event_id"]
    )
    # STREAM_CLOCK is never earlier than event_ts, so least() changes no values. It keeps the column referenced:
    # otherwise the optimizer prunes it before the deduplication, and late rows are no longer dropped.
    return deduped_df.withColumn("event_ts", F.least("event_ts", STREAM_CLOCK)).drop(
        STREAM_CLOCK
    )


def by_recent_event_id(events: DataFrame) -> DataFrame:
    """Deduplicate by event ID within the watermark delay. Older IDs are evicted, so state stays bounded."""
    return (
        pre_deduplicate(events, ["event_id"], "event_ts")
        .dropDuplicatesWithinWatermark(["event_id"])
        .drop(STREAM_CLOCK)
    )


def by_content(events: DataFrame) -> DataFrame:
    """Deduplicate by content, ignoring event IDs. The key includes event time, so old state is safe to evict."""
    keys = list(schemas.CONTENT_COLUMNS)
    return (
        pre_deduplicate(events, keys, "event_ts")
        .dropDuplicates([*keys, STREAM_CLOCK])
        .drop(STREAM_CLOCK)
    )


def deduplicate_by_offset(records: DataFrame, forget: bool = False) -> DataFrame:
    """Deduplicate by topic offset. `forget` evicts old offsets from state and requires a watermark on `broker_ts`."""
    keys = list(schemas.LOG_POSITION)
    return pre_deduplicate(records, keys, "broker_ts").dropDuplicates(
        keys + ["broker_ts"] * forget
    )


def pre_deduplicate(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Keep only the first row and the row with the latest timestamp for each key in an Arrow batch.

    Spark's streaming deduplication has no map-side step, so it would shuffle all rows of a hot key to one task.
    The first row is the one to retain, and the latest is within the watermark if any duplicate is.
    Only keys and timestamps are transferred out of the JVM.
    """
    keep_mask_udf = F.arrow_udf(_build_keep_mask, "boolean").asNondeterministic()
    return df.where(keep_mask_udf(F.struct(*keys), F.unix_micros(time_column)))


def _build_keep_mask(keys: pa.Array, times: pa.Array) -> pa.Array:
    key_table = pa.Table.from_struct_array(keys)
    time_desc_indices = np.argsort(-times.to_numpy(), kind="stable")
    sorted_keys = key_table.take(time_desc_indices).append_column(
        "row", pa.array(time_desc_indices)
    )
    indices = sorted_keys.group_by(key_table.column_names, use_threads=False).aggregate(
        [("row", "min"), ("row", "first")]
    )
    keep_mask = np.zeros(len(keys), dtype=bool)
    keep_mask[indices["row_min"].to_numpy()] = keep_mask[
        indices["row_first"].to_numpy()
    ] = True
    return pa.array(keep_mask)
