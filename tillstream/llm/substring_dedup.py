"""Remove passages that also occur in an earlier document, using word-level seed-and-extend matching.

Documents are joined on anchors selected by winnowing; every shared window is guaranteed to contain one. Within a
group of identical seeds, each is extended in both directions against the pivot (the seed from the earliest document),
and matches that reach the length threshold are kept. This avoids all-pairs comparison without missing duplicates:
any window absent from the pivot contains a mismatched word where extension stopped. That word and the match so far
form a longer seed, which regroups the other documents containing the window.

The first step is a salted join. Small groups are then resolved within a single task, while oversized groups go through
further joins. Seeds in groups still oversized after a few joins are expanded to full windows and resolved by a final join.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, starmap, takewhile
from operator import attrgetter, eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.errors import ConfigurationError
from tillstream.llm import ragged, repeats, winnowing
from tillstream.llm.hashing import span_hashes
from tillstream.llm.repeats import TEXT_KEY
from tillstream.llm.runtime import ship_library, materialize
from tillstream.operators.skew import ROW_COUNT, salted_join

MIN_WORDS = 50

# Maximum size of a seed group that is resolved within a single task.
GROUP_LIMIT = 512

# Number of join iterations before seeds in oversized groups are expanded to full windows.
MAX_JOINED_STEPS = 3

_KEY_FIELDS = [(name, pa.int64()) for name in TEXT_KEY]
_SEGMENT_SCHEMA = pa.schema(
    [
        *_KEY_FIELDS,
        ("start", pa.int32()),
        ("length", pa.int32()),
        ("anchor_start", pa.int32()),
        ("anchor", pa.int64()),
    ]
)
_MATCH_SCHEMA = pa.schema([*_KEY_FIELDS, ("start", pa.int32()), ("end", pa.int32())])
_SEED_SCHEMA = pa.schema(
    [
        *_MATCH_SCHEMA,
        *((name, pa.binary()) for name in ("words", "before", "after")),
        ("echo", pa.int32()),
    ]
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "removed": repeats.SPANS_TYPE,
        "text": pa.binary(),
    }
)


class _Seed(NamedTuple):
    """The `words` of a text from `start` to `end`, with the surrounding context available for extension.

    Consecutive occurrences of a seed in periodic text are stored once; `echo` is the offset in words from the
    first occurrence to the last. A completed match is represented as a seed whose `words` is None.
    """

    text_id: int
    text_hash: int
    start: int
    end: int
    words: bytes | None = None
    before: bytes | None = None
    after: bytes | None = None
    echo: int = 0


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Remove every run of `min_words` words that also occurs in the original text of a document with a smaller id.

    Returns one row per input row with `doc_id`, `n_words`, the merged `removed` spans (word offsets, end exclusive)
    and the remaining words as `text`, joined by single spaces. Words are split on ASCII whitespace and not normalized.
    Null and empty texts have no words, and long texts are never truncated. Rows with the same id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Empty input produces an empty result.
    """
    if min_words < 1:
        raise ConfigurationError("a repeat must have at least one word")
    ship_library(docs.sparkSession)
    texts = repeats.select_keyed_texts(docs)
    texts_with_id = texts.where(F.col("doc_id").isNotNull()).drop("doc_id")
    segments = materialize(
        texts_with_id.mapInArrow(
            partial(_winnow, min_words), from_arrow_schema(_SEGMENT_SCHEMA)
        ),
        "stretches",
    )
    shared_segments = repeats.filter_shared_anchors(segments, _has_multiple_documents())
    candidate_segments = shared_segments.select(
        *TEXT_KEY, "start", "length", "anchor_start"
    )
    candidate_texts = texts_with_id.join(
        repeats.collect_by_text(candidate_segments, "stretches"), TEXT_KEY
    )
    seeds = materialize(
        candidate_texts.mapInArrow(
            partial(_extract_seeds, min_words), from_arrow_schema(_SEED_SCHEMA)
        ),
        "seeds",
    )
    matches = repeats.collect_by_text(
        _find_matches(seeds, min_words, group_limit), "matches"
    )
    cleaned = (
        texts.join(matches, TEXT_KEY, "left")
        .drop(*TEXT_KEY)
        .mapInArrow(_remove_repeated_spans, from_arrow_schema(_RESULT_SCHEMA))
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _find_matches(seeds: DataFrame, min_words: int, group_limit: int) -> DataFrame:
    """Find the spans that duplicate an earlier text, starting from materialized seeds."""
    schema = from_arrow_schema(_SEED_SCHEMA)
    is_oversized = F.col("group_size") > group_limit
    match_dfs, small_group_dfs = [], []
    for step in range(MAX_JOINED_STEPS):
        extensions = _extended_by_join(seeds, min_words)
        match_dfs.append(extensions.where(F.col("words").isNull()))
        longer_seeds = extensions.where(F.col("words").isNotNull()).withColumn(
            "anchor", F.xxhash64("words")
        )
        longer_seeds = materialize(
            repeats.filter_shared_anchors(longer_seeds, _has_multiple_documents()),
            "longer-seeds",
        )
        small_group_dfs.append(
            longer_seeds.where(~is_oversized).select(
                *_SEED_SCHEMA.names, F.lit(step).alias("step")
            )
        )
        seeds = longer_seeds.where(is_oversized).select(_SEED_SCHEMA.names)
        if seeds.isEmpty():
            break
    else:
        windows = materialize(
            seeds.mapInArrow(partial(_expand_to_windows, min_words), schema),
            "window-seeds",
        )
        match_dfs.append(_extended_by_join(windows, min_words))
    grouped = (
        reduce(DataFrame.union, small_group_dfs)
        .repartition("words", "step")
        .sortWithinPartitions("words")
    )
    match_dfs.append(
        materialize(
            grouped.drop("step").mapInArrow(
                partial(_resolve_seed_groups, min_words), schema
            ),
            "matches",
        )
    )
    return reduce(DataFrame.union, match_dfs).select(_MATCH_SCHEMA.names)


def _extended_by_join(seeds: DataFrame, min_words: int) -> DataFrame:
    """Extend each seed against its group's pivot, returning matches and longer seeds. The join is salted for skew."""
    pivot = F.min(
        F.struct(
            *(
                F.col(name).alias(f"other_{name}")
                for name in ("text_id", "before", "after")
            )
        )
    )
    agg_exprs = [
        pivot.alias("earliest"),
        F.count("*").alias(ROW_COUNT),
        _has_multiple_documents().alias("can_match"),
    ]
    pivots = materialize(
        seeds.groupBy("words").agg(*agg_exprs).where("can_match"), "earliest-seeds"
    )
    pairs = salted_join(seeds, pivots, ["words"], [*TEXT_KEY, "start"]).select(
        *_SEED_SCHEMA.names, "earliest.*"
    )
    return materialize(
        pairs.mapInArrow(
            partial(_extend_pairs, min_words), from_arrow_schema(_SEED_SCHEMA)
        ),
        "extended-seeds",
    )


def _avg_windows_per_seed(seeds: DataFrame, min_words: int) -> float:
    n_before, n_after = (
        F.regexp_count(F.col(side).cast("string"), F.lit("[^ ]+"))
        for side in ("before", "after")
    )
    return (
        seeds.agg(F.avg(n_before + F.col("end") - F.col("start") + n_after)).first()[0]
        - min_words
        + 1
    )


def _has_multiple_documents() -> Column:
    return F.min("text_id") < F.max("text_id")


def _anchor_length(min_words: int) -> int:
    """Return the anchor length in words. A shorter length gives fewer anchors but more false-positive candidates."""
    return max(min_words // 3, 1)


def _winnow(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in repeats.iter_text_chunks(batches):
        texts = chunk["content"].to_pylist()
        content = np.frombuffer(b" ".join(texts), np.uint8)
        starts, ends = ragged.find_true_runs(
            (content != 0x20) & ((content < 0x09) | (content > 0x0D))
        )
        n_words = np.diff(
            np.searchsorted(
                starts, ragged.lengths_to_offsets(ragged.sequence_lengths(texts) + 1)
            )
        )
        segments = winnowing.find_segments(
            span_hashes(content, starts, ends),
            n_words,
            min_words,
            _anchor_length(min_words),
        )
        keys = chunk.select(TEXT_KEY).take(segments.sequence).columns
        yield pa.record_batch(
            [
                *keys,
                segments.start,
                segments.length,
                segments.anchor_start,
                segments.anchor,
            ],
            _SEGMENT_SCHEMA,
        )


def _extract_seeds(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_seeds(
        text_id: int, text_hash: int, content: bytes, segments: list[tuple]
    ) -> list[_Seed]:
        words, seeds = content.split(), []
        for segment_start, length, start in sorted(segments):
            end = start + _anchor_length(min_words)
            seed = _Seed(
                text_id,
                text_hash,
                start,
                end,
                *_join_seed_and_context(
                    words, segment_start, start, end, segment_start + length
                ),
            )
            if seeds and _is_periodic_repeat(seeds[-1], seed, min_words):
                seeds[-1] = seeds[-1]._replace(echo=start - seeds[-1].start)
            else:
                seeds.append(seed)
        return seeds

    texts = repeats.batches_to_rows(repeats.iter_text_chunks(batches))
    return repeats.rows_to_batches(
        chain.from_iterable(starmap(build_seeds, texts)), _SEED_SCHEMA
    )


def _is_periodic_repeat(previous: _Seed, seed: _Seed, min_words: int) -> bool:
    """Return whether two seeds have the same words and context, and are close enough for their matches to merge."""
    is_same = (previous.words, previous.before, previous.after) == (
        seed.words,
        seed.before,
        seed.after,
    )
    return is_same and seed.start - previous.start - previous.echo <= min_words


def _join_seed_and_context(
    words: list[bytes], context_start: int, start: int, end: int, context_end: int
) -> tuple[bytes, bytes, bytes]:
    return (
        b" ".join(words[start:end]),
        b" ".join(words[context_start:start]),
        b" ".join(words[end:context_end]),
    )


def _expand_to_windows(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each window around a seed as a seed with no context. It cannot be extended, so a digest replaces its words."""

    def iter_windows() -> Iterator[_Seed]:
        for seed in map(_Seed._make, repeats.batches_to_rows(batches)):
            words = b" ".join([seed.before, seed.words, seed.after]).split()
            offset = seed.start - len(seed.before.split())
            for i in range(len(words) - min_words + 1):
                digest = xxhash.xxh3_128_digest(b" ".join(words[i : i + min_words]))
                yield seed._replace(
                    start=offset + i,
                    end=offset + i + min_words,
                    words=digest,
                    before=b"",
                    after=b"",
                )

    return repeats.rows_to_batches(iter_windows(), _SEED_SCHEMA)


def _extend_pairs(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    extensions = (
        _extend_seed(_Seed(*row[:-3]), *row[-3:], min_words)
        for row in repeats.batches_to_rows(batches)
    )
    return repeats.rows_to_batches(chain.from_iterable(extensions), _SEED_SCHEMA)


def _resolve_seed_groups(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    groups = groupby(
        map(_Seed._make, repeats.batches_to_rows(batches)), attrgetter("words")
    )
    return repeats.rows_to_batches(
        chain.from_iterable(
            _resolve_seed_group(list(group), min_words) for _, group in groups
        ),
        _SEED_SCHEMA,
    )


def _resolve_seed_group(seeds: list[_Seed], min_words: int) -> Iterator[_Seed]:
    """Yield all matches within a group of seeds that have the same words."""
    pending = [seeds]
    while pending:
        group, extensions_by_words = pending.pop(), defaultdict(list)
        pivot = min(group)
        for seed in group:
            for extension in _extend_seed(
                seed, pivot.text_id, pivot.before, pivot.after, min_words
            ):
                extensions_by_words[extension.words].append(extension)
        yield from extensions_by_words.pop(None, [])
        pending += (group for group in extensions_by_words.values() if len(group) > 1)


def _extend_seed(
    seed: _Seed, pivot_id: int, pivot_before: bytes, pivot_after: bytes, min_words: int
) -> Iterator[_Seed]:
    """Yield the seed's match with the pivot if it qualifies as a duplicate, and a longer seed per mismatched side."""
    before = seed.before.split()
    after = seed.after.split()
    n_left = (
        len(before)
        if seed.before == pivot_before
        else _common_prefix_length(reversed(before), reversed(pivot_before.split()))
    )
    n_right = (
        len(after)
        if seed.after == pivot_after
        else _common_prefix_length(after, pivot_after.split())
    )
    if (
        seed.text_id > pivot_id
        and n_left + seed.end - seed.start + n_right >= min_words
    ):
        yield _Seed(
            seed.text_id,
            seed.text_hash,
            seed.start - n_left,
            seed.end + n_right + seed.echo,
        )
    if n_left == len(before) and n_right == len(after):
        return

    words = before + seed.words.split() + after
    start, end = len(before), len(words) - len(after)
    if n_left < len(before):
        mismatch_index = start - n_left - 1
        parts = _join_seed_and_context(
            words, 0, mismatch_index, end, mismatch_index + min_words
        )
        yield _Seed(
            seed.text_id,
            seed.text_hash,
            seed.start - n_left - 1,
            seed.end,
            *parts,
            seed.echo,
        )
    mismatch_index = end + n_right
    context_start = max(start - n_left, mismatch_index + 1 - min_words)
    if context_start + min_words <= len(words):
        parts = _join_seed_and_context(
            words, context_start, start, mismatch_index + 1, len(words)
        )
        yield _Seed(
            seed.text_id,
            seed.text_hash,
            seed.start,
            seed.end + n_right + 1,
            *parts,
            seed.echo,
        )


def _common_prefix_length(left: Iterable[bytes], right: Iterable[bytes]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def remove_spans(
        doc_id: int | None, content: bytes, matches: list[repeats.Span]
    ) -> tuple:
        words = content.split()
        removed_spans = repeats.merge_spans(matches)
        remaining_words = chain.from_iterable(
            words[gap] for gap in repeats.iter_gaps(removed_spans, len(words))
        )
        return doc_id, len(words), removed_spans, b" ".join(remaining_words)

    for chunk in repeats.iter_text_chunks(batches):
        yield from repeats.rows_to_batches(
            (remove_spans(*row) for row in repeats.batches_to_rows([chunk])),
            _RESULT_SCHEMA,
        )
