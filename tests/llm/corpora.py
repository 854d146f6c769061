"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """anchor component_id content copies copy_no count doc expected fingerprint group item_id lane leaks
    n_rows node part rank score shard size spans start target text_hash text_id toxic weight words _place _slice"""

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "naïve 漢字 😀",
    "x" * 3000,
]


def create_documents_df(
    spark: SparkSession, texts: list[str | None] | list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, or from texts with ids assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES.split()}
    )


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate lowercase pseudo-words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("bcdfghklmn"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(n))
        for n in word_ids
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)
