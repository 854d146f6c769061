import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.builders import get_physical_plan
from tests.llm.corpora import with_conflicting_columns
from tillstream.llm import mixing
from tillstream.session import temporary_options


def create_corpus_df(spark, rows):
    """Create a corpus DataFrame from (doc_id, source, word count) tuples."""
    doc_rows = [
        (doc_id, source, None if size is None else "w\x0b" * size)
        for doc_id, source, size in rows
    ]
    return spark.createDataFrame(
        doc_rows, "doc_id long, source string, text string"
    ).coalesce(2)


def compute_reference_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets by iteratively redistributing the excess budget of sources capped at `max_epochs`."""
    caps, capped = {source: max_epochs * size for source, size in sizes.items()}, {}
    while uncapped := [source for source in sizes if source not in capped]:
        budget_per_weight = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: caps[source]
            for source in uncapped
            if budget_per_weight * weights[source] > caps[source]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
    return capped


@pytest.mark.parametrize("budget", [0.3, 1.5, 2.5])
def test_each_source_is_within_one_document_of_redistributed_target(spark, budget):
    rng = random.Random(0)
    source_names = ["Z", "a", "b", "b ", "é", "￿", "😀", None]
    sources = rng.choices(source_names, [1, 30, 9, 2, 5, 9, 1, 3], k=3000)
    rows = [
        (doc_id, source, int(300 ** rng.random()))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(doc_id, "a", 17) for doc_id in range(3000, 4500)]
    config = mixing.MixConfig(mixing.round_robin_weights([5, 2, 1]), budget)
    sizes = Counter()
    sampled_sizes = Counter()
    targets = defaultdict(set)
    for row in mixing.plan_mix(create_corpus_df(spark, rows), config).collect():
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 2
        sizes[row.doc.source] += row.size
        sampled_sizes[row.doc.source] += row.size * row.copies
        targets[row.doc.source].add((row.source_size, row.target))

    assert sum(sizes.values()) == sum(size for *_, size in rows)
    for source, target in compute_reference_targets(
        sizes, dict(zip(source_names, [5, 2, 1] * 3)), budget, 2
    ).items():
        assert list(targets[source]) == [(sizes[source], pytest.approx(target))]
        assert abs(sampled_sizes[source] - target) < 300


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs = create_corpus_df(
        spark, [(doc_id, "only", 1 + doc_id % 3) for doc_id in range(400)]
    )

    def sample_doc_ids(df, seed):
        return sorted(
            mixing.mix(df, mixing.MixConfig(F.lit(1), 0.5, seed=seed))
            .select("doc_id")
            .collect()
        )

    assert (
        sample_doc_ids(docs, 0)
        == sample_doc_ids(docs.repartition(7), 0)
        != sample_doc_ids(docs, 1)
    )


def test_handles_edge_case_rows_zero_weight_sources_and_conflicting_columns(spark):
    rows = [
        (1, "a", None),
        (2, "a", 0),
        (3, "empty", 0),
        (4, "unwanted", 5),
        (None, "a", 3),
        (5, "a", 200_000),
    ]
    docs = with_conflicting_columns(create_corpus_df(spark, rows + [(6, "a", 4)] * 2))
    mixed_df = mixing.mix(
        docs, mixing.MixConfig(mixing.weights_by_name({"a": 1, "empty": 9}), budget=2)
    )
    assert mixed_df.columns == [*docs.drop("copy_no").columns, "copy_no"]
    expected = [
        (doc_id, copy_no, "own size")
        for doc_id in (None, 5, 6, 6)
        for copy_no in (1, 2)
    ]
    assert Counter(
        map(tuple, mixed_df.select("doc_id", "copy_no", "size").collect())
    ) == Counter(expected)


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs_or_cartesian_joins(
    spark,
):
    mixed_df = mixing.mix(
        create_corpus_df(spark, []), mixing.MixConfig(mixing.round_robin_weights([1]))
    )
    assert not any(
        operator in get_physical_plan(mixed_df)
        for operator in ("EvalPython", "InArrow", "InPandas", "Cartesian")
    )
    assert mixed_df.collect() == []


def test_assigns_round_robin_weights_to_many_sources_across_partitions(spark):
    rng = random.Random(1)
    sizes = {f"host{rng.random()}": int(5000 ** rng.random()) for _ in range(5000)} | {
        None: 40
    }
    source_names = [*sorted(filter(None, sizes)), None]
    sources_df = spark.createDataFrame(sizes.items(), "source string, source_size long")
    with temporary_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = mixing.with_source_targets(
            sources_df, mixing.MixConfig(mixing.round_robin_weights([5, 2, 1]), 1.5)
        ).collect()
    assert {row.source_no: row.source for row in rows} == dict(enumerate(source_names))
    expected = compute_reference_targets(
        sizes, dict(zip(source_names, cycle([5, 2, 1]))), 1.5, 2
    )
    assert {row.source: row.target for row in rows} == pytest.approx(expected)


def test_plan_without_text_column_counts_words_once_and_yields_same_sample(spark):
    docs = create_corpus_df(
        spark, [(doc_id, "only", 1 + doc_id % 3) for doc_id in range(60)]
    )
    config = mixing.MixConfig(F.lit(1), 0.5)
    pruned_df = mixing.plan_mix(docs, config, carried=["doc_id"])
    full_df = mixing.plan_mix(docs, config)
    assert "regexp" not in get_physical_plan(pruned_df)
    assert set(pruned_df.select("doc.doc_id", "copies").collect()) == set(
        full_df.select("doc.doc_id", "copies").collect()
    )
