"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tillstream.llm import ragged
from tillstream.llm.decontamination import (
    BM25_B,
    BM25_K1,
    ContaminationRules,
    contamination_report,
    drop_contaminated,
)
from tillstream.llm.wand import BlockMaxIndex

BENCHMARK_ITEMS = [generate_text(seed, 40) for seed in range(1000, 1030)] + [
    generate_text(1030, 500)
]


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def get_leaked_item_ids(docs, benchmark, **options):
    report = sorted(contamination_report(docs, benchmark, **options).collect())
    assert all(row.contaminated == bool(row.leaks) for row in report)
    return [[leak.item_id for leak in row.leaks] for row in report]


@pytest.mark.parametrize(
    "n_entries, threshold", [(3, 0.2), (50, 0.05), (900, 0.4), (900, 0.8)]
)
def test_wand_matches_exhaustive_scoring(n_entries, threshold):
    rng = np.random.default_rng(n_entries)
    term_frequencies = 1 / np.arange(1, 201)
    impacts = (
        (rng.random((n_entries, 200)) < 2 * term_frequencies)
        * rng.random((n_entries, 200))
        / term_frequencies**0.5
    )
    impacts /= impacts.sum(axis=1, keepdims=True)
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex.build(terms, entries, impacts[entries, terms])
    query_term_mask = (
        rng.random((300, len(index.terms))) < np.linspace(0, 0.6, 300)[:, None]
    )
    scores = query_term_mask @ impacts[:, index.terms].T

    hits = sorted(
        index.search(
            query_term_mask.sum(axis=1), np.nonzero(query_term_mask)[1], threshold
        )
    )
    assert hits and [hit[:2] for hit in hits] == list(
        zip(*np.nonzero(scores >= threshold))
    )
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])
    assert (
        list(
            index.search(
                np.zeros(2, int), ragged.concat_ranges(0, np.zeros(0, int)), threshold
            )
        )
        == []
    )


@pytest.mark.parametrize("shard_terms", [1_000_000, 700])
def test_detects_copies_at_any_offset_and_ignores_vocabulary_overlap(
    spark, shard_terms
):
    words = BENCHMARK_ITEMS[3].split()
    cases = [
        (
            f"{generate_text(offset, offset)} {BENCHMARK_ITEMS[offset % 30]} {generate_text(-1, 90)}",
            [offset % 30],
        )
        for offset in range(140)
    ]
    cases += [
        (BENCHMARK_ITEMS[1].upper().replace(" ", ",\n"), [1]),
        (apply_random_edits(BENCHMARK_ITEMS[2], 0, 3), [2]),
        (" ".join(words[:30]), [3]),
        (
            f"{BENCHMARK_ITEMS[5]} {generate_text(1, 100_000)} {BENCHMARK_ITEMS[4]}",
            [4, 5],
        ),
        (f"{generate_text(2, 33)} {BENCHMARK_ITEMS[30]}", [30]),
        (" ".join(words[:8]), []),
        (" ".join(random.Random(0).sample(words, len(words))), []),
        (generate_text(3, 20_000), []),
    ]
    texts, expected = zip(*cases)
    benchmark = create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
    assert get_leaked_item_ids(
        create_documents_df(spark, texts), benchmark, shard_terms=shard_terms
    ) == list(expected)


@pytest.mark.parametrize("shard_terms", [1_000_000, 700])
def test_detects_long_verbatim_excerpt_regardless_of_item_length(spark, shard_terms):
    items = [*BENCHMARK_ITEMS, generate_text(1031, 59)]
    long_item = items[30].split()
    medium_item = items[31].split()
    excerpts = [
        (medium_item[:26], [31]),
        (medium_item[24:53], [31]),
        (long_item[200:300], [30]),
        (long_item[:12], []),
    ]
    excerpts += [(long_item[start : start + 13], [30]) for start in range(488)]
    cases = [
        (" ".join([generate_text(i, i % 140), "x", *words, "x"]), item_ids)
        for i, (words, item_ids) in enumerate(excerpts)
    ]
    texts, expected = zip(
        *cases,
        (" ".join(long_item[:7]), []),
        (" ".join(long_item[7:14]), []),
        (" ".join(long_item[-13:]), [30]),
    )
    docs = create_documents_df(spark, texts)
    benchmark = create_benchmark_df(spark, enumerate(items))
    assert get_leaked_item_ids(docs, benchmark, shard_terms=shard_terms) == list(
        expected
    )
    assert drop_contaminated(
        docs, benchmark, shard_terms=shard_terms
    ).count() == expected.count([])


def test_shared_excerpt_reports_all_matching_items_with_same_scores_as_retrieval(spark):
    shared_excerpt = generate_text(2000, 13)
    benchmark = create_benchmark_df(
        spark,
        enumerate(
            [
                f"{shared_excerpt} {BENCHMARK_ITEMS[0]}",
                f"{BENCHMARK_ITEMS[1]} {shared_excerpt}",
                BENCHMARK_ITEMS[2],
            ]
        ),
    )
    docs = create_documents_df(spark, [shared_excerpt])
    retrieval_rules = ContaminationRules(
        min_score=0.01, lone_overlap=0.01, min_run_terms=99
    )
    excerpt_leaks, retrieval_leaks = (
        contamination_report(docs, benchmark, rules).first().leaks
        for rules in (ContaminationRules(), retrieval_rules)
    )
    assert [
        leak.item_id
        for leak in excerpt_leaks
        if leak.score < ContaminationRules().min_score
    ] == [0, 1]
    assert excerpt_leaks == retrieval_leaks


def test_score_is_normalized_by_item_bm25_self_score(spark):
    item_term_counts = [Counter(text.split()) for text in BENCHMARK_ITEMS[:30]] + [
        Counter("a b c d e f".split())
    ]
    matched_terms = BENCHMARK_ITEMS[0].split()[:30]
    mean_length = np.mean([item.total() for item in item_term_counts])

    def compute_bm25_weight(term):
        doc_freq = sum(term in item for item in item_term_counts)
        term_freq = item_term_counts[0][term]
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * item_term_counts[0].total() / mean_length
        )
        return (
            math.log(1 + (len(item_term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * (BM25_K1 + 1)
            / (term_freq + length_norm)
        )

    benchmark = create_benchmark_df(
        spark, enumerate([*BENCHMARK_ITEMS[:30], "a b c d e f"])
    )
    (leak,) = (
        contamination_report(
            create_documents_df(spark, [" ".join(matched_terms)]), benchmark
        )
        .first()
        .leaks
    )
    assert leak == (
        0,
        pytest.approx(
            sum(map(compute_bm25_weight, set(matched_terms)))
            / sum(map(compute_bm25_weight, item_term_counts[0]))
        ),
        1.0,
        0.0,
    )


@pytest.mark.parametrize(
    "columns", ["question, answer", "question || ' Answer: ' || answer AS text"]
)
def test_short_question_is_flagged_only_with_its_answer(spark, columns):
    question = "Which river flows through the old town of Velmar?"
    benchmark = spark.sql(
        f"SELECT 7 AS item_id, {columns} FROM VALUES ('{question}', 'The Ostra') t(question, answer)"
    )
    texts = [
        f"{question} It is the Ostra.",
        f"{question} Nobody knows.",
        "The Ostra flows through the old town.",
    ]
    assert get_leaked_item_ids(create_documents_df(spark, texts), benchmark) == [
        [7],
        [],
        [],
    ]


def test_handles_edge_case_rows_and_conflicting_columns_in_both_inputs(spark):
    benchmark = create_benchmark_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, BENCHMARK_ITEMS[0]),
            (20, BENCHMARK_ITEMS[1]),
            (20, BENCHMARK_ITEMS[1]),
        ],
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, BENCHMARK_ITEMS[2]),
        (50, BENCHMARK_ITEMS[3]),
        (50, BENCHMARK_ITEMS[3]),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *clean_rows,
                (None, BENCHMARK_ITEMS[0]),
                (50, BENCHMARK_ITEMS[1]),
                (50, BENCHMARK_ITEMS[1]),
            ],
        )
    )
    decontaminated_df = drop_contaminated(
        docs, benchmark.selectExpr("*", "0 AS item", "0 AS terms", "'x' AS question")
    )
    assert decontaminated_df.columns == docs.columns
    assert Counter(decontaminated_df.collect()) == Counter(
        docs.collect()[: len(clean_rows)]
    )
    report = contamination_report(docs, benchmark).collect()
    leak_counts = Counter(
        (row.doc_id, leak.item_id) for row in report for leak in row.leaks
    )
    assert leak_counts == {(None, None): 1, (50, 20): 2}


def test_handles_empty_benchmark_or_documents(spark):
    assert get_leaked_item_ids(
        create_documents_df(spark, BENCHMARK_ITEMS[:1]), create_benchmark_df(spark, [])
    ) == [[]]
    assert (
        drop_contaminated(
            create_documents_df(spark, []),
            create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        ).collect()
        == []
    )
