"""Test the corpus queries and pipeline on realistic tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows, table_to_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_mixing import compute_reference_targets
from tests.llm.test_personal_data import plain_matches
from tests.llm.test_simhash import brute_force_components, slow_fingerprint
from tillstream.llm import html_text, queries
from tillstream.llm.runtime import materialize
from tillstream.llm.token_counts import tokenizer_path


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_column_by_id(data_dir, name, column):
    table = read_table(data_dir, name)
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, read_table(data_dir, name))
        return connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        doc_id: text or ""
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }


def test_nearest_neighbours_have_exact_scores_and_high_recall(spark, sample_dir):
    ranked = table_to_rows(run_sql(sample_dir, queries.EXACT_NEIGHBOURS_SQL))
    exact = {(query_id, vec_id): score for query_id, _, vec_id, score in ranked}
    actual = queries.nearest_neighbours(spark, sample_dir).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in exact]
    assert len(actual) == len(exact) and len(hits) >= 0.9 * len(exact)
    assert [row.score for row in hits] == pytest.approx(
        [exact[row.query_id, row.vec_id] for row in hits], rel=1e-12
    )


def test_token_counts_match_tokenizers_library(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.TOKENIZER)))
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    assert sorted(queries.document_token_counts(spark, sample_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.repeated_bytes, queries.REPEATED_BYTES_SQL),
    ],
    ids=["words", "bytes"],
)
def test_substring_dedup_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(query(spark, sample_dir).toArrow(), run_sql(sample_dir, statement))


def test_detects_toxicity_in_held_out_documents(spark, large_dir):
    labels = read_column_by_id(large_dir, "labels", "toxic")
    scored = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[0, 1], confusion_matrix[1, 0], 1
    )


def test_held_out_labels_do_not_affect_training(spark, sample_dir):
    docs, labels = (
        queries.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", F.when(queries.is_held_out(), 1 - labels.toxic).otherwise(labels.toxic)
    )
    assert (
        queries.train_toxicity_model(docs, labels).factors
        == queries.train_toxicity_model(docs, flipped_labels).factors
    ).all()


def test_source_mix_meets_per_source_targets(spark, sample_dir, texts):
    sources = read_column_by_id(sample_dir, "documents", "source")
    rows = queries.source_mix(spark, sample_dir).collect()
    word_counts = [
        (doc_id, len(text.encode().split())) for doc_id, text in texts.items()
    ]
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(word_counts)
    names = sorted(set(sources.values()), key=lambda name: (name is None, name))
    sizes = {
        name: sum(row.size for row in rows if sources[row.doc_id] == name)
        for name in names
    }
    for name, target in compute_reference_targets(
        sizes, dict(zip(names, [5, 2, 1] * len(names))), 1.5, 2
    ).items():
        source_rows = [row for row in rows if sources[row.doc_id] == name]
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_simhash_clusters_match_brute_force(spark, sample_dir, texts):
    fingerprints = {doc_id: slow_fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root_id)
        for doc_id, root_id in brute_force_components(fingerprints, 3).items()
    ]
    assert sorted(queries.simhash_classes(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_page_texts_match_article_blocks(spark, sample_dir):
    pages = read_column_by_id(sample_dir, "pages", "html")
    for row in queries.page_texts(spark, sample_dir).collect():
        article = "".join(
            re.findall("(?s)<article>(.*)</article>", pages.pop(row.page_id) or "")
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, blocks)),
            len(row.text),
        )
    assert not pages


def test_block_heuristics_extract_articles_without_semantic_markup(sample_dir):
    char_counts = Counter()
    for page in filter(None, read_column_by_id(sample_dir, "pages", "html").values()):
        stripped_page = re.sub(
            r"<(/?)(?:article|main|nav|aside|header|footer|div)\b[^>]*>",
            r"<\1div>",
            page,
        )
        expected, actual = (
            set(html_text.extract(markup).splitlines())
            for markup in (page, stripped_page)
        )
        assert actual or not expected
        for name, blocks in {
            "wanted": expected,
            "found": actual,
            "both": expected & actual,
        }.items():
            char_counts[name] += sum(map(len, blocks))
    assert char_counts["both"] > 0.97 * max(char_counts["wanted"], char_counts["found"])


def test_pii_spans_include_all_regex_matches_and_are_empty_for_clean_documents(
    spark, sample_dir, texts
):
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        matches = plain_matches(texts[row.doc_id])
        serialized = [":".join(map(str, match)) for match in matches]
        counts = Counter(kind for kind, *_ in matches)
        assert row[1:5] == (
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            matches
        )


def test_flags_only_documents_containing_benchmark_items(spark, sample_dir, texts):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(
        map(normalize, read_column_by_id(sample_dir, "benchmark", "text").values())
    )
    counts = {
        doc_id: sum(map(normalize(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    actual = queries.benchmark_leaks(spark, sample_dir).collect()
    assert any(counts.values())
    assert sorted(row[:3] for row in actual) == sorted(
        (doc_id, count > 0, count) for doc_id, count in counts.items()
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic corpus: 100 labelled documents (every fifth is toxic), plus test cases for each stage."""
    data_dir = tmp_path_factory.mktemp("planted")
    long_text = generate_text(500, 40_000)
    benchmark_item = generate_text(501, 40)
    rows = [
        (doc_id, generate_text(doc_id, 60) + " snarg" * 3 * (doc_id % 5 == 0))
        for doc_id in range(100)
    ]
    rows += [
        (100, "snarg snarg snarg " + generate_text(100, 60)),
        (101, long_text),
        (102, apply_random_edits(long_text, 0, 1)),
        (1, rows[1][1]),
    ]
    rows += [
        (103, f"{generate_text(103, 300)} {benchmark_item}"),
        (104, "write to ann@example.org"),
        (None, generate_text(105, 60)),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 200)
    source = F.when(F.col("doc_id") % 2 == 0, "even").when(F.col("doc_id") > 50, "odd")
    tables = {
        "documents": with_conflicting_columns(
            create_documents_df(spark, rows)
        ).withColumn("source", source),
        "labels": spark.range(100).selectExpr(
            "id AS doc_id", "int(id % 5 = 0) AS toxic"
        ),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_item)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, planted_dir):
    docs, affected_ids = queries.read(spark, planted_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, planted_dir), name)
        assert output_df.dtypes == docs.dtypes
        affected_ids[name] = sorted(
            row.doc_id for row in Counter(docs.collect()) - Counter(output_df.collect())
        )
        docs = output_df
    assert affected_ids == {
        "toxicity": [*range(0, 101, 5)],
        "near_duplicates": [1, 102, 201, 202],
        "decontamination": [103],
        "personal_data": [104],
    }
    mixed_df = corpus_pipeline.run(spark, planted_dir)
    assert Counter(mixed_df.collect()) == Counter(
        corpus_pipeline.mix_sources(spark, docs, planted_dir).collect()
    )
    assert [row.text for row in mixed_df.where("doc_id = 104").collect()] == [
        "write to <EMAIL>"
    ] * 2


def test_every_stage_handles_empty_input(spark, planted_dir):
    empty_df = queries.read(spark, planted_dir, "documents").limit(0)
    assert [
        stage(spark, empty_df, planted_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
