import math

import numpy as np
import pytest

from tests.builders import get_physical_plan
from tests.llm.corpora import with_conflicting_columns
from tillstream.errors import ConfigurationError
from tillstream.llm import neighbours
from tillstream.llm.vantage_tree import VantageTree
from tillstream.session import temporary_options


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


def brute_force_neighbours(rows, k):
    for query_id, query in rows:
        candidates = [
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )


def test_relaxation_of_one_is_exact_across_shards_and_blocks_with_varying_norms_and_ties(
    spark,
):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(240, 5)) * rng.lognormal(size=(240, 1))
    embeddings[::3] = 9 * embeddings[1]
    rows = list(zip(rng.permutation(240).tolist(), embeddings.tolist()))
    vectors_df = with_conflicting_columns(create_vectors_df(spark, rows))
    index = neighbours.build_index(vectors_df, shard_values=300, leaf_size=4)
    result_df = neighbours.search(
        index, vectors_df, k=7, relaxation=1, block_values=500
    )
    assert index.count() == 4
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_neighbours(rows, 7)
    )


def test_shards_in_same_task_share_query_blocks_and_match_only_same_dimension_queries(
    spark,
):
    rng = np.random.default_rng(2)
    rows_3d, rows_4d = (
        list(enumerate(rng.normal(size=(60, dim)).tolist(), 100 * dim))
        for dim in (3, 4)
    )
    vectors_df = create_vectors_df(spark, rows_3d + rows_4d)
    index = neighbours.build_index(vectors_df, shard_values=60, leaf_size=4)
    with temporary_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        result_df = neighbours.search(
            index, vectors_df, k=5, relaxation=1, block_values=150
        )
        plan = get_physical_plan(result_df)
        rows = result_df.collect()
    assert "hashpartitioning(task" not in plan
    assert sorted(map(tuple, rows)) == sorted(
        [*brute_force_neighbours(rows_3d, 5), *brute_force_neighbours(rows_4d, 5)]
    )


def test_higher_relaxation_trades_recall_for_fewer_comparisons():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20_000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    queries = rng.normal(size=(100, 8))
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    tree = VantageTree.build(ids, vectors, neighbours.LEAF_SIZE)
    relaxation_factors = (1, neighbours.RELAXATION, 30)
    exact, default, relaxed = (
        tree.search(np.full(100, -1), queries, 20, factor)
        for factor in relaxation_factors
    )

    def compute_recall(result):
        return np.mean(
            [
                np.isin(expected_ids, actual_ids)
                for expected_ids, actual_ids in zip(ground_truth, result.ids)
            ]
        )

    assert (exact.ids == ground_truth).all()
    assert compute_recall(relaxed) < 0.9 <= compute_recall(default)
    assert (
        relaxed.comparisons
        < default.comparisons
        < exact.comparisons
        < 0.9 * len(queries) * len(vectors)
    )


@pytest.mark.parametrize("dimensions", [3, 8, 64])
@pytest.mark.parametrize(
    "spread, outlier", [(0.5, 1), (1, 1), (0, 1.1), (0, 3), (0, 100)]
)
def test_default_relaxation_maintains_recall_with_varying_norms(
    dimensions, spread, outlier
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, dimensions))
    vectors *= rng.lognormal(sigma=spread, size=(4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors[0] *= outlier
    queries = rng.normal(size=(100, dimensions))
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    tree = VantageTree.build(np.arange(len(vectors)), vectors, neighbours.LEAF_SIZE)
    result = tree.search(np.full(100, -1), queries, 20, neighbours.RELAXATION)
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids)
                for expected_ids, actual_ids in zip(ground_truth, result.ids)
            ]
        )
        >= 0.99
    )


def test_ignores_invalid_vectors_and_returns_fewer_than_k_rows_with_few_candidates(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = create_vectors_df(spark, rows + list(enumerate(invalid_vectors, 10)))
    result_df = neighbours.search(neighbours.build_index(vectors_df), vectors_df, k=20)
    assert sorted(result_df.collect()) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    assert neighbours.recall(result_df.where("query_id = 1"), result_df) == 0.5


def test_handles_empty_index_or_queries_and_rejects_relaxation_below_one(spark):
    vectors_df = create_vectors_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = create_vectors_df(spark, [])
    assert (
        neighbours.search(neighbours.build_index(empty_df), vectors_df, k=3).collect()
        == []
    )
    assert (
        neighbours.search(neighbours.build_index(vectors_df), empty_df, k=3).collect()
        == []
    )
    with pytest.raises(ConfigurationError):
        neighbours.search(empty_df, empty_df, k=3, relaxation=0.5)
