"""Approximate nearest neighbour search by inner product, with one vantage-point tree per shard.

Vectors are hash-partitioned into bounded shards, and queries into bounded blocks. Every block is searched against
every shard's tree, and the per-shard top-k results are merged. Neither side is broadcast, and a task holds one tree
at a time. Regardless of its shard count, a task receives each block once and emits one top-k list per query.

Input DataFrames have the columns `vec_id` and `embedding`. Rows are skipped if the id is null, or if the vector is
null, empty, all zeros or has a null or non-finite component. Only vectors of the same dimension are compared.
"""

import math
from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.errors import ConfigurationError
from tillstream.llm.runtime import ship_library, materialize
from tillstream.llm.vantage_tree import VantageTree
from tillstream.operators.skew import first_per_key

# Shard and block sizes are measured in vector components, so memory use is independent of dimensionality.
SHARD_VALUES = 1 << 20
QUERY_BLOCK_VALUES = 1 << 17
LEAF_SIZE = 128
RELAXATION = 2.0

_TREE_COLUMNS = "ids array<long>, " + ", ".join(
    f"{field.name} array<double>" for field in fields(VantageTree)[1:]
)


def build_index(
    vectors_df: DataFrame, shard_values: int = SHARD_VALUES, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Build a materialized index of all valid vectors, one tree per row. Duplicate ids keep the vector that sorts first."""
    ship_library(vectors_df.sparkSession)

    def build_shard_tree(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id").combine_chunks()
        embeddings = (
            shard["embedding"].chunk(0).flatten().to_numpy().reshape(len(shard), -1)
        )
        tree = VantageTree.build(shard["vec_id"].to_numpy(), embeddings, leaf_size)
        arrays = {
            name: pa.ListArray.from_arrays([0, array.size], array.ravel())
            for name, array in vars(tree).items()
        }
        return pa.table(
            {"dimensions": pa.array([key[0]]), "shard": pa.array([key[1]]), **arrays}
        )

    shards = _hash_partition_vectors(vectors_df, shard_values).groupBy(
        "dimensions", "part"
    )
    return materialize(
        shards.applyInArrow(
            build_shard_tree, f"dimensions int, shard long, {_TREE_COLUMNS}"
        ),
        "vantage-trees",
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    block_values: int = QUERY_BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, `rank`, `vec_id` and `score` (double-precision inner product).

    The search is exact when `relaxation` is 1; larger values prune more subtrees. Self-matches are excluded, and ties
    go to the smaller id. Fewer than `k` candidates yield fewer rows, and an empty index or query set yields none.
    """
    if k < 1 or relaxation < 1:
        raise ConfigurationError("k and the relaxation must be 1 or more")
    ship_library(index_df.sparkSession)
    candidates_df = _join_trees_with_queries(
        index_df, queries_df, block_values
    ).mapInArrow(
        lambda batches: _search_trees(batches, k, relaxation),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in `exact_df` found in `approx_df`, or 1 if there are none. Useful for tuning."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(join_keys).join(
        approx_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined_df.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _join_trees_with_queries(
    index_df: DataFrame, queries_df: DataFrame, block_values: int
) -> DataFrame:
    """Join each tree with every query block of the same dimension, distributing the trees evenly across tasks."""
    n_shards = (index_df.agg(F.max("shard")).first()[0] or 0) + 1
    n_tasks = min(
        n_shards, int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    trees_df = index_df.withColumn(
        "task", (F.col("shard") % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    query_blocks_df = (
        _hash_partition_vectors(queries_df, block_values)
        .groupBy("dimensions", "part")
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
        .select(
            "dimensions",
            "queries",
            F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1))).alias("task"),
        )
        .repartitionById(n_tasks, "task")
    )
    return trees_df.join(query_blocks_df.hint("merge"), ["task", "dimensions"])


def _hash_partition_vectors(
    vectors_df: DataFrame, values_per_partition: int
) -> DataFrame:
    """Return valid vectors with `dimensions` and `part`. Partitioning by id hash also spreads out identical vectors."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_df = (
        vectors_df.select(
            F.col("vec_id").cast("long"),
            vector.cast("array<double>"),
            F.size(vector).alias("dimensions"),
        )
        .where(F.col("vec_id").isNotNull() & is_finite)
        .where(F.exists(vector, lambda value: value != 0))
    )
    n_partitions = math.ceil(
        (valid_df.agg(F.sum("dimensions")).first()[0] or 1) / values_per_partition
    )
    bucketed_df = valid_df.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))
    )
    return first_per_key(
        bucketed_df.repartition(n_partitions, "part"), ["part", "vec_id"], ["embedding"]
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], k: int, relaxation: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            dimensions = row["dimensions"].as_py()
            arrays = {
                field.name: row[field.name].values.to_numpy()
                for field in fields(VantageTree)
            }
            matrices = {
                name: arrays[name].reshape(-1, dimensions)
                for name in ("vectors", "vantages")
            }
            ids, embeddings = row["queries"].values.flatten()
            query_ids = ids.to_numpy()
            queries = embeddings.flatten().to_numpy().reshape(-1, dimensions)
            top_k = VantageTree(**arrays | matrices).search(
                query_ids, queries, k, relaxation
            )
            valid_idx = np.nonzero(top_k.scores > -np.inf)
            yield pa.record_batch(
                {
                    "query_id": query_ids[valid_idx[0]],
                    "vec_id": top_k.ids[valid_idx],
                    "score": top_k.scores[valid_idx],
                }
            )
