"""Shared helpers for the substring deduplication operators.

Texts are keyed by `TEXT_KEY`, an id plus a content hash, to distinguish different texts that have the same id.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import ragged
from tillstream.llm.runtime import CHUNK_BYTES, materialize, encode_utf8
from tillstream.operators.skew import ROW_COUNT, salted_join

TEXT_KEY = ["text_id", "text_hash"]

Span = tuple[int, int]
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

_ROWS_PER_BATCH = 2048


def text_key() -> list[Column]:
    return [
        F.zeroifnull("doc_id").cast("long").alias("text_id"),
        F.xxhash64(encode_utf8("text")).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, the `TEXT_KEY` columns and the UTF-8 encoded text as `content`."""
    return docs.select(
        F.col("doc_id").cast("long"), *text_key(), encode_utf8("text").alias("content")
    )


def filter_shared_anchors(segments: DataFrame, is_shared: Column) -> DataFrame:
    """Keep segments whose anchor group satisfies the aggregate predicate `is_shared`, and add its `group_size`."""
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias(ROW_COUNT), is_shared.alias("is_shared")
    )
    shared_anchors = materialize(
        anchor_stats.where("is_shared").drop("is_shared"), "shared-anchors"
    )
    return salted_join(
        segments,
        shared_anchors.withColumn("group_size", F.col(ROW_COUNT)),
        ["anchor"],
        [*TEXT_KEY, "start"],
    )


def collect_by_text(df: DataFrame, output_col: str) -> DataFrame:
    """Group by `TEXT_KEY` and collect the remaining columns into an array of structs named `output_col`."""
    return df.groupBy(TEXT_KEY).agg(
        F.collect_list(F.struct(*df.drop(*TEXT_KEY).columns)).alias(output_col)
    )


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ragged.chunk_slices(
            pc.binary_length(batch["content"]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[chunk]


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield batch rows as tuples. An array of structs becomes a list of tuples, or an empty list if it is null."""
    for batch in batches:
        yield from zip(*map(_column_to_list, batch.columns))


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            [
                pa.array(column, field.type)
                for column, field in zip(zip(*batch_rows), schema)
            ],
            schema,
        )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans, and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def iter_gaps(spans: list[Span], length: int) -> Iterator[slice]:
    """Iterate over the slices of a sequence not covered by `spans`, which must already be merged."""
    return map(
        slice, [0, *(end for _, end in spans)], [*(start for start, _ in spans), length]
    )


def _column_to_list(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return (
            column.to_pylist()
            if column.null_count
            else column.to_numpy(zero_copy_only=False).tolist()
        )
    elements = list(zip(*map(_column_to_list, column.flatten().flatten())))
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy()).tolist()
    return [elements[start:end] for start, end in zip([0, *ends], ends)]
