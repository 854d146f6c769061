import random
import string
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillstream.errors import ConfigurationError
from tillstream.llm.token_counts import MergeTable, token_count, tokenizer_path

FRAGMENTS = [
    *"'strevmld S1٣!é漢😀\t\n\x1c\x85\xa0 ́",
    "  ",
    "'ll",
    "'re",
    "aaa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def table(path):
    return MergeTable.load(path)


@pytest.fixture(scope="module")
def library_counts(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=5,
    )
)
def test_counts_match_tokenizers_library_for_any_batch(table, library_counts, texts):
    assert table.count_tokens(texts).tolist() == library_counts(texts)


def test_counts_match_tokenizers_library_across_unicode_range(table, library_counts):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 97) if not 0xD800 <= cp <= 0xDFFF
    ]
    texts = [f"a{chr(cp)}'s 1{chr(cp)}  {chr(cp)}" for cp in code_points]
    assert table.count_tokens(texts).tolist() == library_counts(texts)


def test_handles_edge_case_long_and_duplicate_rows_with_conflicting_columns(
    spark, path, library_counts
):
    long_word = "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 400_000),
        long_word,
        " " * 50_000,
    ]
    counts_df = with_conflicting_columns(create_documents_df(spark, texts)).select(
        "doc_id", token_count("text", path)
    )
    assert [count for _, count in sorted(counts_df.collect())] == library_counts(texts)
    assert (
        create_documents_df(spark, []).select(token_count("text", path)).collect() == []
    )


def test_rejects_unsupported_tokenizer_and_unset_tokenizer_dir(monkeypatch):
    with pytest.raises(ConfigurationError, match="not a plain byte-level"):
        MergeTable.load(tokenizer_path("word_bpe_49k.json"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        tokenizer_path("byte_bpe_50k.json")
