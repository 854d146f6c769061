"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Charikar (2002); Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). If the bits are partitioned into
d + 1 blocks, two fingerprints within Hamming distance d match on at least one block. Each fingerprint is therefore
assigned to one bucket per block, and distances are verified within buckets. Oversized buckets are split recursively
on their remaining bits in the same way, which bounds the group size per task without missing any pair.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.errors import ConfigurationError
from tillstream.functions import ColumnOrName
from tillstream.llm import ragged
from tillstream.llm.runtime import map_texts, ship_library, materialize
from tillstream.operators.components import connected_components
from tillstream.operators.skew import ROW_COUNT, first_per_key, salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Maximum number of distinct fingerprints compared pairwise in a bucket. Larger buckets are split.
BUCKET_LIMIT = 512

_BITS = 64
_FINGERPRINTS_PER_CHUNK = 1 << 15
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a long, by strict majority vote per bit over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words forms
    a single shingle. A null text, or one with no words, has fingerprint zero.
    """
    return map_texts(
        text, lambda texts: [_simhash(text, shingle_words) for text in texts], "long"
    )


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Null and empty texts all have fingerprint zero, so they share a cluster. Duplicate rows are preserved.
    Rows with a null id add no edges and get a null `component_id`. Empty input produces an empty result.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one complete row per cluster, choosing the minimum id. Rows with a null id are always kept."""
    clusters = find_near_duplicate_clusters(docs, shingle_words, max_distance)
    canonical_ids = clusters.where(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    canonical_docs = docs.select("doc_id", F.struct("*").alias("doc")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    deduplicated_docs = first_per_key(canonical_docs, ["doc_id"], ["doc.text"]).select(
        "doc.*"
    )
    return deduplicated_docs.union(docs.where(F.col("doc_id").isNull()))


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Add `component_id` to a materialized table of `doc_id` and `fingerprint`. Identical fingerprints share a node."""
    if max_distance < 0 or bucket_limit < 2**max_distance:
        raise ConfigurationError(
            "the distance must not be negative, and a bucket must hold 2 ** distance fingerprints"
        )
    ship_library(fingerprints.sparkSession)
    has_id = F.col("doc_id").isNotNull()
    counts = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias(ROW_COUNT)
    )
    nodes = materialize(counts, "distinct-fingerprints")
    buckets = _build_candidate_buckets(
        nodes.select("fingerprint", "node").dropna(), max_distance + 1, bucket_limit
    )
    edges = buckets.mapInArrow(
        lambda batches: _find_spanning_edges(batches, max_distance),
        "high long, low long",
    )
    clusters = nodes.join(connected_components(edges.distinct()), "node", "left")
    return salted_join(fingerprints, clusters, ["fingerprint"], ["doc_id"]).select(
        "doc_id",
        "fingerprint",
        F.when(has_id, F.coalesce("component", "node")).alias("component_id"),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(
        0, 2048, 256, dtype=np.uint16
    )
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    )
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _block_masks(fixed_mask: int, n_blocks: int) -> list[int]:
    """Partition the bits outside `fixed_mask` round-robin into blocks; return each block's mask ORed with it."""
    bits = np.int64(1) << np.arange(_BITS)
    free_bits = bits[bits & fixed_mask == 0]
    return [
        fixed_mask | int(np.bitwise_or.reduce(free_bits[block::n_blocks]))
        for block in range(n_blocks)
    ]


def _build_candidate_buckets(
    fingerprints: DataFrame, n_blocks: int, limit: int
) -> DataFrame:
    """Build buckets of at most `limit` `members`, such that every near-duplicate pair shares at least one bucket."""

    @F.arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        return pa.array(
            [_block_masks(mask, n_blocks) for mask in masks.to_pylist()],
            pa.list_(pa.int64()),
        )

    bucket_key = ["mask", "bits"]
    pending = fingerprints.withColumn(
        "masks", F.array(*map(F.lit, _block_masks(0, n_blocks)))
    )
    assigned = []
    while True:
        entries = pending.select(
            "fingerprint",
            "node",
            F.explode(F.col("masks").cast("array<long>")).alias("mask"),
        )
        entries = entries.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = entries.groupBy(bucket_key).agg(F.count("*").alias(ROW_COUNT))
        oversized = materialize(
            bucket_sizes.where(F.col(ROW_COUNT) > limit), "crowded-buckets"
        )
        if oversized.isEmpty():
            break
        joined = salted_join(
            entries,
            oversized.withColumn("masks", refine_masks("mask")),
            bucket_key,
            ["node"],
            "left",
        )
        joined = materialize(joined, "bucket-entries")
        assigned.append(joined.where(F.col("masks").isNull()).drop("masks"))
        pending = joined.where(F.col("masks").isNotNull())
    return (
        reduce(DataFrame.unionByName, assigned, entries)
        .groupBy(bucket_key)
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify Hamming distances within each bucket and emit only a spanning forest of the matching pairs."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for chunk in ragged.chunk_slices(sizes, _FINGERPRINTS_PER_CHUNK):
            hashes, nodes = (
                field.to_numpy()
                for field in batch["members"][chunk].flatten().flatten()
            )
            node_ids, node_indices = np.unique(nodes, return_inverse=True)
            roots = np.arange(len(node_ids))
            bucket_ends = np.repeat(np.cumsum(sizes[chunk]), sizes[chunk])
            left = np.arange(len(hashes))
            for offset in range(1, sizes[chunk].max()):
                left = left[left + offset < bucket_ends[left]]
                matched = left[
                    np.bitwise_count(
                        (hashes[left] ^ hashes[left + offset]).view(np.uint64)
                    )
                    <= max_distance
                ]
                roots = _union_sets(
                    roots, node_indices[matched], node_indices[matched + offset]
                )
            is_non_root = node_ids[roots] != node_ids
            yield pa.record_batch(
                {"high": node_ids[is_non_root], "low": node_ids[roots[is_non_root]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with union-find and return every element's root, the minimum member of its set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
