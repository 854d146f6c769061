"""Detect benchmark contamination using BM25 retrieval followed by question and answer overlap checks.

Benchmark items are indexed, and every passage of every document is used as a query. Scores are normalized by the
entry's own BM25 score, so one threshold works for both short and long items. Passages overlap by one entry length
and long items are split into multiple entries, so a copied entry is always fully contained in one passage.
Retrieval ignores word order, so every entry that reaches the threshold is verified by n-gram overlap.

A long verbatim excerpt counts as a leak even if it is a small fraction of its item. It may score too low against
any single entry to be retrieved, so these long n-grams are also looked up by hash.

Documents are never shuffled. A benchmark that spans multiple index shards requires one corpus scan per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.errors import ConfigurationError
from tillstream.llm import ragged, repeats
from tillstream.llm.hashing import ngram_hashes
from tillstream.llm.repeats import TEXT_KEY
from tillstream.llm.runtime import decode_texts, map_texts, materialize
from tillstream.llm.terms import Terms
from tillstream.llm.wand import BlockMaxIndex
from tillstream.operators.skew import BROADCAST_ROW_LIMIT, ROW_COUNT, salted_join

BM25_K1, BM25_B = 1.2, 0.75
ENTRY_TERMS = 64
PASSAGE_TERMS = 2 * ENTRY_TERMS

# Total number of item terms per index shard. Shards are broadcast one at a time.
SHARD_TERMS = 1_000_000

# For single-text items, the question ends at the last question mark or before the last answer label.
_QUESTION_END = r"(?is)^(.*)(?:\?|\banswer\s*:)(?=.*[\p{L}\p{N}])(.*)"

_LEAK_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*TEXT_KEY, "item_id")]
    + [(name, pa.float64()) for name in ("score", "question_overlap", "answer_overlap")]
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for flagging a benchmark item as leaked.

    The overlap of a question or answer is the fraction of its terms covered by n-grams of length `gram` that also
    occur in the document. An item is leaked if both overlaps reach `min_overlap` or either reaches `lone_overlap`,
    provided at least `min_matched_terms` terms match in total (all terms, for a shorter item). It is also leaked,
    regardless of score and overlap, if the document contains `min_run_terms` consecutive terms from it. Items with
    fewer than `min_item_terms` terms are skipped because they would match by chance.
    """

    min_score: float = 0.35
    gram: int = 4
    min_overlap: float = 0.5
    lone_overlap: float = 0.6
    min_matched_terms: int = 13
    min_item_terms: int = 5
    min_run_terms: int = 13

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_score <= 1
            or min(self.gram, self.min_item_terms, self.min_run_terms) < 1
        ):
            raise ConfigurationError(
                "min_score must be above 0 and at most 1, and lengths must be positive"
            )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    shard_terms: int = SHARD_TERMS,
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `leaks` (`item_id`, `score` and both overlaps, sorted by item) for each row.

    `benchmark` must have `item_id` and either `question` and `answer` or a single `text`. A text with no question
    mark or answer label is treated as a completion task whose last quarter is the answer. Matching ignores case and
    punctuation. Null and empty texts on either side never match. Each row is evaluated independently on its full
    text, even if it is a duplicate or has no ID; duplicate items count once. If the benchmark is empty, all
    documents are clean.
    """
    leaks_df = repeats.collect_by_text(
        _find_leaks(docs, benchmark, rules, shard_terms), "leaks"
    )
    sorted_leaks = F.coalesce(F.sort_array(F.array_distinct("leaks")), F.array())
    joined_df = repeats.select_keyed_texts(docs).join(leaks_df, TEXT_KEY, "left")
    return joined_df.select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        sorted_leaks.alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    shard_terms: int = SHARD_TERMS,
) -> DataFrame:
    """Drop the rows that `contamination_report` flags as contaminated, preserving all columns."""
    leak_keys_df = _find_leaks(docs, benchmark, rules, shard_terms).select(TEXT_KEY)
    keyed_df = docs.select(F.struct("*").alias("doc"), *repeats.text_key())
    join_strategy = (
        "broadcast" if leak_keys_df.count() <= BROADCAST_ROW_LIMIT else "merge"
    )
    return keyed_df.join(
        leak_keys_df.hint(join_strategy), TEXT_KEY, "left_anti"
    ).select("doc.*")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules, shard_terms: int
) -> DataFrame:
    spark = docs.sparkSession
    schema = from_arrow_schema(_LEAK_SCHEMA)
    items_df = materialize(
        _prepare_benchmark_items(benchmark, rules), "benchmark-items"
    )
    n_terms, n_entries = items_df.agg(
        F.sum(F.size("terms")), F.sum("n_entries")
    ).first()
    if not n_terms:
        return spark.createDataFrame([], schema)
    postings_df = materialize(
        _build_postings(items_df, n_entries, n_terms / n_entries), "benchmark-postings"
    )
    texts_df = repeats.select_keyed_texts(docs).drop("doc_id")
    n_shards = math.ceil(n_terms / shard_terms)
    leak_dfs = []
    for shard_id in range(n_shards):
        in_shard = F.pmod("item", F.lit(n_shards)) == shard_id
        if shard_items := items_df.where(in_shard).toArrow():
            shard = spark.sparkContext.broadcast(
                _Shard.of(shard_items, postings_df.where(in_shard).toArrow(), rules)
            )
            leak_dfs.append(
                materialize(
                    texts_df.mapInArrow(partial(_search_shard, shard), schema), "leaks"
                )
            )
            shard.destroy()
    return reduce(DataFrame.union, leak_dfs)


def _prepare_benchmark_items(
    benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Deduplicate items and compute each one's `item` key, hashed `terms` and question length (`n_asked`)."""
    if not {"question", "answer"} <= set(benchmark.columns):
        question, answer = (
            F.regexp_extract("text", _QUESTION_END, group) for group in (1, 2)
        )
        question_or_text = F.when(answer == "", F.col("text")).otherwise(question)
        benchmark = benchmark.select(
            "item_id", question_or_text.alias("question"), answer.alias("answer")
        )
    distinct_df = benchmark.select(
        F.col("item_id").cast("long"), "question", "answer"
    ).distinct()
    hashed_df = distinct_df.select(
        "item_id",
        F.xxhash64(*distinct_df.columns).alias("item"),
        *(
            map_texts(column, _hash_terms, "array<long>").alias(column)
            for column in ("question", "answer")
        ),
    )
    question_length = F.when(F.size("answer") > 0, F.size("question")).otherwise(
        F.ceil(F.size("question") * 0.75)
    )
    return (
        hashed_df.select(
            "item_id",
            "item",
            F.concat("question", "answer").alias("terms"),
            question_length.alias("n_asked"),
        )
        .where(F.size("terms") >= rules.min_item_terms)
        .withColumn("n_entries", F.ceil(F.size("terms") / ENTRY_TERMS))
    )


def _build_postings(items: DataFrame, n_entries: int, mean_length: float) -> DataFrame:
    """Compute the `impact` per (`item`, `part`, `term`): the term's BM25 weight divided by the entry's total weight."""
    term_freq_df = (
        items.select(
            "item",
            "n_entries",
            F.size("terms").alias("n_terms"),
            F.posexplode("terms").alias("at", "term"),
        )
        .groupBy(
            "item",
            F.floor(F.col("at") * F.col("n_entries") / F.col("n_terms")).alias("part"),
            "term",
        )
        .count()
    )
    doc_freq_df = term_freq_df.groupBy("term").agg(F.count("*").alias(ROW_COUNT))
    idf_df = doc_freq_df.withColumn(
        "idf", F.log1p((n_entries - F.col(ROW_COUNT) + 0.5) / (F.col(ROW_COUNT) + 0.5))
    )
    entry_window = Window.partitionBy("item", "part")
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.sum("count").over(entry_window) / mean_length
    )
    return (
        salted_join(term_freq_df, idf_df, ["term"], ["item"])
        .withColumn(
            "weight",
            F.col("idf")
            * F.col("count")
            * (BM25_K1 + 1)
            / (F.col("count") + length_norm),
        )
        .select(
            "item",
            "part",
            "term",
            (F.col("weight") / F.sum("weight").over(entry_window)).alias("impact"),
        )
    )


def _hash_terms(texts: list[bytes]) -> pa.Array:
    terms = Terms.of(decode_texts(texts))
    return pa.ListArray.from_arrays(
        ragged.lengths_to_offsets(terms.counts), terms.hashes.view(np.int64)
    )


def _search_shard(
    shard: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_leaks() -> Iterator[tuple]:
        for chunk in repeats.iter_text_chunks(batches):
            ids, hashes, texts = (column.to_pylist() for column in chunk.columns)
            yield from (
                (ids[idx], hashes[idx], *leak)
                for idx, *leak in shard.value.leaks_in(decode_texts(texts))
            )

    return repeats.rows_to_batches(iter_leaks(), _LEAK_SCHEMA)


@dataclass(frozen=True)
class _RunIndex:
    """Inverted index from the distinct `hashes` of item n-grams (n = `length`) to the `entries` they start in."""

    length: int
    hashes: np.ndarray
    offsets: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, length: int) -> "_RunIndex":
        terms = items["terms"].chunk(0)
        n_entries = items["n_entries"].to_numpy()
        counts = terms.value_lengths().to_numpy()
        n_ngrams = (counts - length + 1).clip(min=0)
        item_idx = ragged.segment_ids(n_ngrams)
        positions = ragged.concat_ranges(0, n_ngrams)
        starts = ragged.lengths_to_offsets(counts)[item_idx] + positions
        hashes = ngram_hashes(terms.flatten().to_numpy().view(np.uint64), length)[
            starts
        ]
        entries = (
            ragged.lengths_to_offsets(n_entries)[item_idx]
            + positions * n_entries[item_idx] // counts[item_idx]
        )
        unique_hashes, hash_counts = np.unique(hashes, return_counts=True)
        return cls(
            length,
            unique_hashes,
            ragged.lengths_to_offsets(hash_counts),
            entries[np.argsort(hashes)],
        )

    def copies_in(
        self, terms: Terms, passage_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield each (passage, entry) pair where the same n-gram starts in both."""
        hash_idx = ragged.lookup_sorted(
            self.hashes, ngram_hashes(terms.hashes, self.length)
        )
        positions = np.flatnonzero(hash_idx >= 0)
        text_offsets = ragged.lengths_to_offsets(terms.counts)
        positions = positions[
            positions + self.length
            <= text_offsets[np.searchsorted(text_offsets, positions, "right")]
        ]
        passages = np.searchsorted(passage_starts, positions, "right") - 1
        for start, size in zip(*ragged.runs(passages)):
            matches = np.unique(hash_idx[positions[start : start + size]])
            posting_idx = ragged.concat_ranges(
                self.offsets[matches], self.offsets[matches + 1] - self.offsets[matches]
            )
            yield from (
                (passages[start], entry)
                for entry in np.unique(self.entries[posting_idx])
            )


@dataclass(frozen=True)
class _Shard:
    rules: ContaminationRules
    index: BlockMaxIndex
    runs: _RunIndex
    item_of_entry: np.ndarray
    items: pa.Table

    @classmethod
    def of(
        cls, items: pa.Table, postings: pa.Table, rules: ContaminationRules
    ) -> "_Shard":
        items = items.sort_by("item").combine_chunks()
        n_entries = items["n_entries"].to_numpy()
        item_keys, parts, terms, impacts = (
            column.to_numpy() for column in postings.columns
        )
        entries = (
            ragged.lengths_to_offsets(n_entries)[
                np.searchsorted(items["item"].to_numpy(), item_keys)
            ]
            + parts
        )
        bm25_index = BlockMaxIndex.build(terms, entries, impacts)
        ngram_index = _RunIndex.of(items, rules.min_run_terms)
        return cls(rules, bm25_index, ngram_index, ragged.segment_ids(n_entries), items)

    def leaks_in(self, texts: list[str]) -> Iterator[tuple]:
        """Yield (text index, item ID, score, question overlap, answer overlap) for each leaked item's best passage."""
        terms = Terms.of(texts)
        stride = PASSAGE_TERMS - ENTRY_TERMS
        offsets = ragged.lengths_to_offsets(terms.counts)
        n_passages = 1 + (terms.counts - ENTRY_TERMS - 1).clip(min=0) // stride
        passage_to_text = ragged.segment_ids(n_passages)
        starts = offsets[passage_to_text] + ragged.concat_ranges(0, n_passages) * stride
        ends = np.minimum(starts + PASSAGE_TERMS, offsets[passage_to_text + 1])

        best: dict[tuple[int, int], tuple] = {}
        for passage, entry, score, has_exact_match in self._candidates(
            terms, starts, ends
        ):
            text_idx, item_idx = passage_to_text[passage], self.item_of_entry[entry]
            item_terms = self.items["terms"][item_idx].values.to_numpy().view(np.uint64)
            lo, hi = np.clip(
                [starts[passage] - len(item_terms), ends[passage] + len(item_terms)],
                *offsets[text_idx : text_idx + 2],
            )
            qa_parts = np.split(item_terms, [self.items["n_asked"][item_idx].as_py()])
            if overlaps := self._verified(
                qa_parts, terms.hashes[lo:hi], has_exact_match
            ):
                best[text_idx, item_idx] = max(
                    best.get((text_idx, item_idx), ()), (round(score, 9), *overlaps)
                )
        return (
            (text_idx, self.items["item_id"][item_idx].as_py(), *metrics)
            for (text_idx, item_idx), metrics in best.items()
        )

    def _candidates(
        self, terms: Terms, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, int, float, bool]]:
        """Yield (passage, entry, score, has_exact_match). The flag marks hits from n-gram lookup rather than BM25."""
        lengths, query_terms = self._queries(terms, starts, ends)
        yield from (
            (*hit, False)
            for hit in self.index.search(lengths, query_terms, self.rules.min_score)
        )
        offsets = ragged.lengths_to_offsets(lengths)
        for passage, entry in self.runs.copies_in(terms, starts):
            yield passage, entry, self.index.score(
                query_terms[offsets[passage] : offsets[passage + 1]], entry
            ), True

    def _queries(
        self, terms: Terms, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of distinct indexed terms in each passage and their concatenated term IDs."""
        term_ids = (
            pc.index_in(terms.hashes.view(np.int64), pa.array(self.index.terms))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(term_ids >= 0)
        query_starts = np.searchsorted(positions, starts)
        counts = np.searchsorted(positions, ends) - query_starts
        keys = np.sort(
            ragged.segment_ids(counts) << 32
            | term_ids[positions][ragged.concat_ranges(query_starts, counts)]
        )
        keys = keys[ragged.runs(keys)[0]]
        return np.bincount(keys >> 32, minlength=len(starts)), keys & 0xFFFFFFFF

    def _verified(
        self,
        qa_parts: list[np.ndarray],
        context_terms: np.ndarray,
        has_exact_match: bool,
    ) -> list[float] | None:
        """Return the question and answer overlaps with a passage's context, or None if the match is not a leak."""
        rules = self.rules
        match_counts = [
            _count_matched_terms(part, context_terms, rules.gram) for part in qa_parts
        ]
        overlaps = [
            count / max(len(part), 1) for count, part in zip(match_counts, qa_parts)
        ]
        has_enough_matches = sum(match_counts) >= min(
            rules.min_matched_terms, sum(map(len, qa_parts))
        )
        has_enough_overlap = (
            min(overlaps) >= rules.min_overlap or max(overlaps) >= rules.lone_overlap
        )
        return (
            overlaps
            if has_exact_match or (has_enough_matches and has_enough_overlap)
            else None
        )


def _count_matched_terms(terms: np.ndarray, context_terms: np.ndarray, n: int) -> int:
    n = min(n, len(terms))
    if not n:
        return 0
    is_match = (
        ragged.lookup_sorted(
            np.sort(ngram_hashes(context_terms, n)), ngram_hashes(terms, n)
        )
        >= 0
    )
    return int(np.count_nonzero(np.convolve(is_match, np.ones(n))))
