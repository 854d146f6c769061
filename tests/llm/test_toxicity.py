import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillstream.llm import toxicity
from tillstream.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)

# Synthetic insults and groups. An insult is toxic only when paired with the group at the same index.
INSULTS = ["snarg", "blurt"]
GROUPS = ["zorks", "quibs"]


def labels_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        generate_text(doc_id, 60) + " Snarg!" * 3 * (doc_id % 5 == 0)
        for doc_id in range(300)
    ]
    return create_documents_df(spark, texts), labels_of(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    docs, labels = corpus
    return toxicity.fit(
        with_conflicting_columns(docs),
        labels.selectExpr("*", "'' AS text", "0 AS draw"),
    )


def test_latent_factors_learn_pairwise_feature_interactions():
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(3000)]
    texts = [
        f"{GROUPS[group]} {generate_text(i, 8)} {INSULTS[insult]}"
        for i, (group, insult) in enumerate(pairs)
    ]
    labels = np.array([group == insult for group, insult in pairs], float)

    def compute_held_out_accuracy(config):
        fm = FactorizationMachine.fit(
            toxicity.features(texts[500:]), labels[500:], 1 << 22, config
        )
        return np.mean(
            (fm.probabilities(toxicity.features(texts[:500])) > 0.5) == labels[:500]
        )

    assert compute_held_out_accuracy(TrainingConfig()) > 0.95
    assert compute_held_out_accuracy(TrainingConfig(factor_rate=0)) < 0.6


def test_linear_time_interaction_term_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(
        np.arange(5), -1.0, rng.normal(size=5), rng.normal(size=(5, 3))
    )
    values = rng.random(5)
    interaction_sum = sum(
        fm.factors[i] @ fm.factors[j] * values[i] * values[j]
        for i in range(5)
        for j in range(i)
    )
    log_odds = np.array([-1, -1 + fm.weights @ values + interaction_sum, -1])
    rows = SparseRows(np.array([0, 5, 0]), np.arange(5), values)
    assert fm.probabilities(rows) == pytest.approx(
        1 / (1 + np.exp(-log_odds)), rel=1e-5
    )


def test_drops_unseen_texts_with_toxic_prefix_or_suffix_and_preserves_edge_case_rows(
    spark, model
):
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1000, 60)),
        *[(50, generate_text(1001, 100_000))] * 2,
    ]
    toxic = [
        (60, "SNARG " * 3 + generate_text(1002, 60)),
        (61, generate_text(1003, 50_000) + " snarg" * 300),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, clean + toxic))
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert filtered_df.collect() == docs.collect()[: len(clean)]


def test_texts_without_terms_get_same_low_score(spark, model):
    scores = (
        create_documents_df(spark, [None, "", " ?! "])
        .select(toxicity.toxicity_score("text", model))
        .distinct()
        .collect()
    )
    assert len(scores) == 1 and 0 < scores[0][0] < toxicity.THRESHOLD


def test_fit_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, corpus, model
):
    docs, labels = corpus
    dirty_labels = labels.union(labels).union(
        labels_of(spark, [(1, None), (None, 1), (9999, 1)])
    )
    retrained = toxicity.fit(docs.union(docs).repartition(5), dirty_labels)
    assert retrained.bias == model.bias and np.array_equal(
        retrained.weights, model.weights
    )


@pytest.mark.parametrize("bound", [{"sample_rows": 20}, {"sample_features": 1400}])
def test_fit_respects_sample_limits(corpus, model, bound):
    assert 0 < len(toxicity.fit(*corpus, **bound).weights) < len(model.weights) / 5


def test_handles_empty_labels_and_empty_corpus(spark, corpus):
    docs, labels = corpus
    assert toxicity.drop_toxic(docs, toxicity.fit(docs, labels.limit(0))).count() == 300
    empty_df = create_documents_df(spark, [])
    assert toxicity.drop_toxic(empty_df, toxicity.fit(empty_df, labels)).collect() == []
