"""Toxicity scoring with a factorization machine over hashed terms.

A text's features are its terms and the stems of its longer terms, hashed into a fixed number of buckets. Counts are
normalized by the square root of the text's length, so a few insults carry similar weight in short and long texts.
Pairwise interaction weights capture toxicity that no single term indicates, such as an insult that is only
offensive alongside the mention of a group.
"""

import pickle
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import ColumnOrName
from tillstream.llm import ragged
from tillstream.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from tillstream.llm.hashing import span_hashes
from tillstream.llm.runtime import decode_texts, map_texts, encode_utf8
from tillstream.llm.terms import Terms

THRESHOLD = 0.3
FEATURE_BITS = 22
STEM_LENGTH = 5

# Limits on the labelled training sample: the number of texts and the total number of features.
SAMPLE_ROWS = 20_000
SAMPLE_FEATURES = 12_000_000

# A feature index and its count are packed into one 32-bit integer for the shuffle to the training task.
_MAX_FEATURE_COUNT = (1 << 31 - FEATURE_BITS) - 1


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_features: int = SAMPLE_FEATURES,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a toxicity model from `labels` (`doc_id`, `toxic` 0 or 1).

    Uses at most `sample_rows` untruncated texts and `sample_features` features in total. Sampling is by ID hash, so
    it is deterministic. Null labels and labels with no matching document are ignored. Duplicate texts count once,
    and are labelled toxic if any copy is. If there are no labels, every text scores 0.1.
    """
    sampled_labels_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select(
            "doc_id",
            (F.col("toxic").cast("int") > 0).alias("toxic"),
            F.xxhash64("doc_id").alias("draw"),
        )
        .orderBy("draw", "toxic")
        .limit(sample_rows)
    )
    training_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .withColumn("counts", map_texts("text", _packed_counts, "array<int>"))
        .groupBy("counts")
        .agg(F.min("draw").alias("draw"), F.max("toxic").alias("toxic"))
        .repartition(1)
        .sortWithinPartitions("draw", "counts")
    )
    model_rows = training_df.mapInArrow(
        partial(_fit_in_task, sample_features, training), "model binary"
    ).collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else _fit_sample(sample_features, training, [])
    )


def toxicity_score(text: ColumnOrName, model: FactorizationMachine) -> Column:
    """Return the probability that the full text is toxic, independent of any other row or column.

    Null texts and texts with no terms are scored using only the model's bias.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        text,
        lambda texts: broadcast_model.value.probabilities(
            features(decode_texts(texts))
        ),
        "double",
    )


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below `threshold` or have no text, preserving all columns. Rows are scored independently."""
    return docs.where(
        (toxicity_score("text", model) < threshold)
        | (F.length(encode_utf8("text")) == 0)
    )


def features(texts: list[str]) -> SparseRows:
    return _to_sparse_rows(*_count_features(texts))


def _fit_in_task(
    max_features: int, training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {"model": [pickle.dumps(_fit_sample(max_features, training, batches))]}
    )


def _fit_sample(
    max_features: int, training: TrainingConfig, batches: Iterable[pa.RecordBatch]
) -> FactorizationMachine:
    lengths = [np.empty(0, np.int64)]
    packed = [np.empty(0, np.int32)]
    labels = [np.empty(0)]
    remaining_budget = max_features
    for batch in batches:
        row_lengths = batch["counts"].value_lengths().to_numpy()
        selected_rows = batch[
            : np.count_nonzero(np.cumsum(row_lengths) <= remaining_budget)
        ]
        remaining_budget -= int(row_lengths.sum())
        lengths.append(row_lengths[: len(selected_rows)])
        packed.append(selected_rows["counts"].flatten().to_numpy().copy())
        labels.append(selected_rows["toxic"].to_numpy(zero_copy_only=False))
    rows = _to_sparse_rows(np.concatenate(lengths), np.concatenate(packed))
    return FactorizationMachine.fit(
        rows, np.concatenate(labels), 1 << FEATURE_BITS, training
    )


def _count_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct features per text, and the feature indices packed with their capped counts."""
    terms = Terms.of(texts)
    text_indices = ragged.segment_ids(terms.counts)
    has_stem = terms.ends - terms.starts > STEM_LENGTH
    stem_hashes = span_hashes(
        terms.folded, terms.starts[has_stem], terms.starts[has_stem] + STEM_LENGTH
    )
    buckets = (
        np.concatenate([terms.hashes, stem_hashes]) >> np.uint64(64 - FEATURE_BITS)
    ).view(np.int64)
    keys = np.sort(
        np.concatenate([text_indices, text_indices[has_stem]]) << FEATURE_BITS | buckets
    )
    run_starts, counts = ragged.runs(keys)
    packed = (
        keys[run_starts] & (1 << FEATURE_BITS) - 1
        | counts.clip(max=_MAX_FEATURE_COUNT) << FEATURE_BITS
    )
    return np.bincount(
        keys[run_starts] >> FEATURE_BITS, minlength=len(texts)
    ), packed.astype(np.int32)


def _packed_counts(texts: list[bytes]) -> pa.Array:
    lengths, packed = _count_features(decode_texts(texts))
    return pa.ListArray.from_arrays(ragged.lengths_to_offsets(lengths), packed)


def _to_sparse_rows(lengths: np.ndarray, packed: np.ndarray) -> SparseRows:
    rows = SparseRows(
        lengths,
        packed & (1 << FEATURE_BITS) - 1,
        (packed >> FEATURE_BITS).astype(np.float32),
    )
    np.divide(
        rows.values,
        np.repeat(np.sqrt(rows.sums(rows.values)), lengths),
        out=rows.values,
    )
    return rows
