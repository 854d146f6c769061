"""Table-level queries built on the corpus operators, each a function of `(spark, data_dir)`.

`data_dir` contains `documents`, `embeddings`, `pages`, `benchmark` and `labels` as `<name>.parquet`. Where a query
can be expressed in SQL, the constant next to it is a DuckDB reference implementation, not designed to scale.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import (
    data_patterns,
    decontamination,
    html_text,
    mixing,
    neighbours,
    personal_data,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_counts,
    toxicity,
)
from tillstream.llm.factorization import FactorizationMachine
from tillstream.llm.runtime import encode_utf8
from tillstream.sources import files

QUERY_ID_STEP = 20
NEIGHBOURS = 20
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
FOLDS, HELD_OUT_FOLD = 4, 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(files.join(str(data_dir), f"{table}.parquet"))


def training_mix_config() -> mixing.MixConfig:
    """Return a config with round-robin source weights 5, 2 and 1, a budget of 1.5x the corpus and at most 2 epochs."""
    return mixing.MixConfig(
        mixing.round_robin_weights([5, 2, 1]), budget=1.5, max_epochs=2
    )


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    return toxicity.fit(docs, labels.where(~is_held_out()))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, NEIGHBOURS)


# Exact search, used as ground truth to measure the recall of the approximate search.
EXACT_NEIGHBOURS_SQL = f"""
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding]))
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
      FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % {QUERY_ID_STEP} = 0)
QUALIFY rank <= {NEIGHBOURS}"""


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    tokenizer_path = token_counts.tokenizer_path(TOKENIZER, tokenizer_dir)
    counts = read(spark, data_dir, "documents").select(
        "doc_id",
        F.length(encode_utf8("text")).cast("long").alias("n_bytes"),
        token_counts.token_count("text", tokenizer_path).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a digest of the remaining text."""
    return substring_dedup.remove_repeated_passages(
        read(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (
    SELECT doc_id, place, words[place] AS word,
           if(place + 49 <= len(words), array_to_string(words[place:place + 49], ' '), NULL) AS passage
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM split)),
earliest AS (SELECT passage, min(doc_id) AS first_id FROM placed GROUP BY passage),
judged AS (
    SELECT doc_id, place, word,
           bool_or(coalesce(first_id < doc_id, false))
               OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM placed LEFT JOIN earliest USING (passage))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the 25% holdout fold."""
    docs = read(spark, data_dir, "documents")
    score = toxicity.toxicity_score(
        "text", train_toxicity_model(docs, read(spark, data_dir, "labels"))
    )
    scored_docs = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once; return counts and a digest of the remaining bytes."""
    return suffix_dedup.remove_repeated_bytes(
        read(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_BYTES_SQL = """
WITH placed AS (
    SELECT doc_id, place, hex(content[place:place]) AS byte,
           if(place + 199 <= octet_length(content), content[place:place + 199], NULL) AS string
    FROM (SELECT doc_id, encode(text) AS content, unnest(range(1, strlen(text) + 1)) AS place FROM documents)),
repeated AS (SELECT string, true AS repeats FROM placed GROUP BY string HAVING count(*) > 1),
judged AS (
    SELECT doc_id, place, byte, count(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) > 0 AS gone
    FROM placed LEFT JOIN repeated USING (string)),
edged AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN edged USING (doc_id) GROUP BY doc_id"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = mixing.plan_mix(
        read(spark, data_dir, "documents"),
        training_mix_config(),
        carried=["doc_id", "source"],
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        "doc.source",
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its cluster's minimum id, linking fingerprints within Hamming distance 3."""
    clusters = simhash.find_near_duplicate_clusters(read(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read(spark, data_dir, "pages").select(
        "page_id", "url", html_text.main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts by kind and a digest of the pattern-matched spans."""
    doc_spans = read(spark, data_dir, "documents").select(
        "doc_id", personal_data.pii_spans("text").alias("spans")
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return doc_spans.select(
        "doc_id",
        *(
            _count_spans_of_kind(kind, pattern_spans).alias(f"n_{kind}")
            for kind in data_patterns.KINDS
        ),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count, and best match with its metrics."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    report = decontamination.contamination_report(docs, benchmark)
    best_match = F.get(
        "leaks",
        F.array_position("leaks.score", F.array_max("leaks.score")).cast("int") - 1,
    )
    summary = report.withColumns(
        {"n_items": F.size("leaks").cast("long"), "best": best_match}
    )
    return summary.select("doc_id", "contaminated", "n_items", "best.*")


def _count_spans_of_kind(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted_spans, ",")


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
