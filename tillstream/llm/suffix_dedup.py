"""Exact substring deduplication: remove every long byte string that occurs more than once, using suffix sorting.

A substring is a duplicate if a suffix starting with it shares a prefix of that length with an adjacent suffix in
sorted order (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022). `collection_bwt` sorts
the suffixes, processing one column of a string collection per pass. Its cost grows with string length, and a global
sort would have to run in a single task, so the corpus is first split into many independent collections of short
strings:

1. `winnowing` splits texts into overlapping segments. All occurrences of a substring fall in segments with the same
   anchor, so a segment whose anchor occurs only once cannot contain a duplicate.
2. Identical segments are added to a collection once, with a copy count. A segment shares every suffix with its
   copies, so an anchor needs no sorting if all of its segments have multiple copies.
3. If an anchor is skewed (shared by too many distinct segments), its segments are split again using longer anchors.
   In the worst case the anchor grows to the whole substring, at which point all of its segments are identical.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, product
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.errors import ConfigurationError
from tillstream.llm import ragged, repeats, winnowing
from tillstream.llm.collection_bwt import CollectionBwt, RowFiles
from tillstream.llm.repeats import TEXT_KEY
from tillstream.llm.runtime import ship_library, materialize
from tillstream.operators.skew import ROW_COUNT, salted_join
from tillstream.sources import files
from tillstream.sources.workspace import allocate_scratch_dir

MIN_BYTES = 200

# These bytes never appear in UTF-8, so three of them can safely encode an anchor.
_ANCHOR_CODE_BYTES = bytes([0xC0, 0xC1, *range(0xF5, 0xFF)])
_ANCHOR_CODE_LENGTH = 3

# Maximum distinct segments per anchor in a collection, and the size at which a collection is flushed.
GROUP_LIMIT = 2048
MAX_SEGMENTS_PER_BATCH = len(_ANCHOR_CODE_BYTES) ** _ANCHOR_CODE_LENGTH

_SEGMENT_KEY = ["anchor", "piece_hash"]
_POSITION_COLUMNS = ["start", "length", "anchor_start"]
_SEGMENT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*TEXT_KEY, "copies", *_SEGMENT_KEY)]
    + [(name, pa.int32()) for name in _POSITION_COLUMNS]
)
_SEGMENT_SPANS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (*_SEGMENT_KEY, ROW_COUNT)),
        ("spans", repeats.SPANS_TYPE),
    ]
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": repeats.SPANS_TYPE,
        "kept": pa.binary(),
    }
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Remove all occurrences of every `min_bytes`-byte substring that is repeated within or across texts.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal `removed` spans (end-exclusive), and the
    `kept` bytes, which may end mid-character. Duplicates are detected in the original input, may overlap, and never
    cross text boundaries. Null and empty texts have zero bytes, and long texts are not truncated. IDs are ignored:
    duplicate rows match each other, and rows with a null ID are processed normally. Invalid UTF-8 is replaced with
    U+FFFD first. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ConfigurationError("a repeat must have at least one byte")
    spark = docs.sparkSession
    ship_library(spark)
    texts_df = repeats.select_keyed_texts(
        docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    )
    work_uri = files.qualify_path(spark, allocate_scratch_dir(spark, "suffix-rows"))
    finder = _RepeatFinder(min_bytes, (min_bytes + 1) // 2, group_limit, work_uri)
    spans_df = finder.repeated_spans(
        texts_df.select(*TEXT_KEY, "content", F.lit(1).cast("long").alias("copies"))
    )
    return (
        texts_df.join(spans_df, TEXT_KEY, "left")
        .drop(*TEXT_KEY)
        .mapInArrow(_remove_repeated_spans, from_arrow_schema(_RESULT_SCHEMA))
    )


class _Segment(NamedTuple):
    anchor: int
    piece_hash: int
    n_rows: int
    copies: int
    anchor_start: int
    content: bytes

    def repeating(self, start: int, end: int) -> tuple:
        return self.anchor, self.piece_hash, self.n_rows, [(start, end)]


@dataclass(frozen=True)
class _RepeatFinder:
    min_bytes: int
    anchor_bytes: int
    group_limit: int
    work_uri: str

    def repeated_spans(self, texts_df: DataFrame) -> DataFrame:
        """Return the `spans` array for each text containing a repeat, given keyed texts with `content` and `copies`."""
        segments_df = materialize(
            texts_df.mapInArrow(self._winnow, from_arrow_schema(_SEGMENT_SCHEMA)),
            "stretches",
        )
        candidates_df = materialize(
            repeats.filter_shared_anchors(segments_df, F.sum("copies") > 1),
            "shared-stretches",
        )
        segment_spans_df = materialize(
            self._spans_of_pieces(
                materialize(_distinct_segments(texts_df, candidates_df), "pieces")
            ),
            "piece-spans",
        )
        text_spans_df = (
            salted_join(
                candidates_df.select(*TEXT_KEY, *_SEGMENT_KEY, "start"),
                segment_spans_df,
                _SEGMENT_KEY,
                [*TEXT_KEY, "start"],
            )
            .select(*TEXT_KEY, F.col("start").alias("origin"), F.inline("spans"))
            .select(
                *TEXT_KEY,
                *(
                    (F.col("origin") + F.col(bound)).alias(bound)
                    for bound in ("start", "end")
                )
            )
        )
        return materialize(
            repeats.collect_by_text(text_spans_df, "spans"), "text-spans"
        )

    def _spans_of_pieces(self, segments_df: DataFrame) -> DataFrame:
        anchor_counts_df = segments_df.groupBy("anchor").agg(
            F.count("*").alias(ROW_COUNT), F.lit(True).alias("is_crowded")
        )
        skewed_anchors_df = materialize(
            anchor_counts_df.where(F.col(ROW_COUNT) > self.group_limit),
            "crowded-anchors",
        )
        if self.anchor_bytes == self.min_bytes or skewed_anchors_df.isEmpty():
            return self._sort_suffixes(segments_df)
        flagged_df = salted_join(
            segments_df, skewed_anchors_df, ["anchor"], ["piece_hash"], "left"
        )
        skewed_texts_df = flagged_df.where("is_crowded").withColumnsRenamed(
            dict(zip(_SEGMENT_KEY, TEXT_KEY))
        )
        skewed_texts_df = materialize(
            skewed_texts_df.select(*TEXT_KEY, "content", "copies", ROW_COUNT),
            "crowded-pieces",
        )
        longer_anchor_finder = replace(
            self,
            anchor_bytes=self.min_bytes - (self.min_bytes - self.anchor_bytes) // 11,
        )
        skewed_spans_df = skewed_texts_df.select(*TEXT_KEY, ROW_COUNT).join(
            longer_anchor_finder.repeated_spans(skewed_texts_df.drop(ROW_COUNT)),
            TEXT_KEY,
        )
        return self._sort_suffixes(
            flagged_df.where(F.col("is_crowded").isNull())
        ).union(skewed_spans_df)

    def _sort_suffixes(self, segments_df: DataFrame) -> DataFrame:
        return (
            segments_df.select(
                *_SEGMENT_KEY, ROW_COUNT, "copies", "anchor_start", "content"
            )
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                self._search_collections, from_arrow_schema(_SEGMENT_SPANS_SCHEMA)
            )
        )

    def _winnow(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in repeats.iter_text_chunks(batches):
            texts = chunk["content"].to_pylist()
            content = b"".join(texts)
            lengths = ragged.sequence_lengths(texts)
            segments = winnowing.find_segments(
                np.frombuffer(content, np.uint8),
                lengths,
                self.min_bytes,
                self.anchor_bytes,
            )
            starts = (
                ragged.lengths_to_offsets(lengths)[segments.sequence] + segments.start
            )
            segment_contents = map(
                content.__getitem__,
                map(slice, starts.tolist(), (starts + segments.length).tolist()),
            )
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, segment_contents), np.uint64
            ).view(np.int64)
            text_columns = (
                chunk.select([*TEXT_KEY, "copies"]).take(segments.sequence).columns
            )
            position_columns = [
                segments.start,
                segments.length,
                segments.anchor_start - segments.start,
            ]
            yield pa.record_batch(
                [*text_columns, segments.anchor, hashes, *position_columns],
                _SEGMENT_SCHEMA,
            )

    def _search_collections(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with RowFiles.under(self.work_uri) as row_files:
            yield from repeats.rows_to_batches(
                self._spans_by_group(repeats.batches_to_rows(batches), row_files),
                _SEGMENT_SPANS_SCHEMA,
            )

    def _spans_by_group(
        self, rows: Iterator[tuple], row_files: RowFiles
    ) -> Iterator[tuple]:
        collection: list[_Segment] = []
        for _, group_iter in groupby(map(_Segment._make, rows), attrgetter("anchor")):
            group = list(group_iter)
            if all(segment.copies > 1 for segment in group):
                yield from (
                    segment.repeating(0, len(segment.content)) for segment in group
                )
                continue
            collection += group
            if len(collection) >= MAX_SEGMENTS_PER_BATCH:
                yield from self._search_collection(collection, row_files)
                collection = []
        if collection:
            yield from self._search_collection(collection, row_files)

    def _search_collection(
        self, segments: list[_Segment], row_files: RowFiles
    ) -> Iterator[tuple]:
        """Yield the repeated span of each segment that has one.

        Every window of a segment contains its anchor, so the anchor can be replaced with a short code, which saves
        one sort pass per byte removed.
        """
        *_, copies, anchor_starts, contents = zip(*segments)
        unused_codes = map(
            bytes, product(_ANCHOR_CODE_BYTES, repeat=_ANCHOR_CODE_LENGTH)
        )
        anchor_codes = {}
        encoded_segments = []
        for start, content in zip(anchor_starts, contents):
            anchor = content[start : start + self.anchor_bytes]
            if anchor not in anchor_codes:
                anchor_codes[anchor] = next(unused_codes)
            encoded_segments.append(
                content[:start]
                + anchor_codes[anchor]
                + content[start + self.anchor_bytes :]
            )

        min_match_length = self.min_bytes - self.anchor_bytes + _ANCHOR_CODE_LENGTH
        match_lengths, suffix_counts = CollectionBwt.build(
            encoded_segments, min_match_length, row_files
        ).longest_repeats(min_match_length)
        repeat_indices = np.flatnonzero(
            (match_lengths >= min_match_length)
            | np.repeat(np.array(copies) > 1, suffix_counts)
        )
        segment_indices = ragged.segment_ids(suffix_counts)[repeat_indices]
        starts = ragged.concat_ranges(0, suffix_counts)[repeat_indices]
        # All windows of a segment overlap at its anchor, so the repeated ones form one contiguous span.
        run_starts, run_lengths = ragged.runs(segment_indices)
        ends = starts[run_starts + run_lengths - 1] + self.min_bytes
        for segment_index, start, end in zip(
            segment_indices[run_starts].tolist(),
            starts[run_starts].tolist(),
            ends.tolist(),
        ):
            yield segments[segment_index].repeating(start, end)


def _distinct_segments(texts_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Deduplicate segments and extract the `content` of each from just one of the texts that contain it."""
    distinct_df = segments_df.groupBy(_SEGMENT_KEY).agg(
        F.min(F.struct(*TEXT_KEY, *_POSITION_COLUMNS)).alias("first"),
        F.sum("copies").alias("copies"),
        F.count("*").alias(ROW_COUNT),
    )
    segments_by_text_df = repeats.collect_by_text(
        distinct_df.select("first.*", *_SEGMENT_KEY, "copies", ROW_COUNT), "pieces"
    )
    return (
        texts_df.join(segments_by_text_df, TEXT_KEY)
        .select("content", F.inline("pieces"))
        .withColumn(
            "content", F.substring("content", F.col("start") + 1, F.col("length"))
        )
        .drop("start", "length")
    )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_result_row(
        doc_id: int | None, content: bytes, spans: list[repeats.Span]
    ) -> tuple:
        removed_spans = repeats.merge_spans(spans)
        return (
            doc_id,
            len(content),
            removed_spans,
            b"".join(
                content[gap] for gap in repeats.iter_gaps(removed_spans, len(content))
            ),
        )

    for chunk in repeats.iter_text_chunks(batches):
        yield from repeats.rows_to_batches(
            (build_result_row(*row) for row in repeats.batches_to_rows([chunk])),
            _RESULT_SCHEMA,
        )
