import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tillstream.llm import ragged, winnowing
from tillstream.llm.collection_bwt import NO_SYMBOL, CollectionBwt, RowFiles
from tillstream.llm.suffix_dedup import remove_repeated_bytes


def brute_force_dedup(rows, min_bytes):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + min_bytes]
        for _, data in encoded_docs
        for i in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in encoded_docs:
        is_removed = np.zeros(len(data), bool)
        for i in range(len(data) - min_bytes + 1):
            if counts[data[i : i + min_bytes]] > 1:
                is_removed[i : i + min_bytes] = True
        yield doc_id, len(data), tuple(
            zip(*ragged.find_true_runs(is_removed))
        ), np.frombuffer(data, np.uint8)[~is_removed].tobytes()


def assert_matches_brute_force(docs, min_bytes, **options):
    actual = remove_repeated_bytes(docs, min_bytes, **options).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ) == (
        Counter(brute_force_dedup(docs.select("doc_id", "text").collect(), min_bytes))
    )


def test_bwt_and_lcp_array_match_known_example(tmp_path):
    with RowFiles.under(str(tmp_path)) as files:
        bwt = CollectionBwt.build([b"banana"], 10, files)
    assert bwt.symbols.tobytes() == b"annb" + bytes([NO_SYMBOL]) + b"aa"
    assert bwt.shared.tolist() == [0, 0, 1, 3, 0, 0, 2]
    assert list(tmp_path.iterdir()) == []


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab\0", max_size=9).map(str.encode), max_size=6),
    st.sampled_from([1, 4, 300]),
)
def test_longest_repeats_match_pairwise_suffix_comparison(
    tmp_path_factory, strings, max_lcp
):
    suffixes = [string[i:] for string in strings for i in range(len(string))]
    other_suffixes = [suffixes[:i] + suffixes[i + 1 :] for i in range(len(suffixes))]
    longest = [
        max((len(commonprefix([suffix, other])) for other in rest), default=0)
        for suffix, rest in zip(suffixes, other_suffixes)
    ]
    with RowFiles.under(str(tmp_path_factory.getbasetemp())) as files:
        actual, _ = CollectionBwt.build(strings, max_lcp, files).longest_repeats()
    assert actual.tolist() == [min(length, max_lcp) for length in longest]


def test_each_window_is_in_one_segment_and_identical_windows_share_an_anchor():
    rng = np.random.default_rng(0)
    lengths = np.array([0, 11, 12, 130_000, 5, 70_000])
    window_size = 12
    symbols = rng.integers(0, 2, lengths.sum(), np.uint8)
    anchors, seen = {}, Counter()
    for seq_id, start, length, anchor_start, anchor in zip(
        *winnowing.find_segments(symbols, lengths, window_size, 5)
    ):
        for pos in range(start, start + length - window_size + 1):
            seen[seq_id, pos] += 1
            content = symbols[lengths[:seq_id].sum() + pos :][:window_size].tobytes()
            assert anchors.setdefault(content, (anchor, anchor_start - pos)) == (
                anchor,
                anchor_start - pos,
            )
    assert seen == Counter(
        (seq_id, pos)
        for seq_id, size in enumerate(lengths)
        for pos in range(size - window_size + 1)
    )


def test_removes_all_occurrences_including_overlaps_without_spanning_document_boundaries(
    spark,
):
    docs = create_documents_df(
        spark, ["1abcd2", "3abcd4", "abc", "d5", "zzzzz", "yyyy", "6éé7", "8éé9"]
    )
    actual = sorted(remove_repeated_bytes(docs, min_bytes=4).collect())
    assert [bytes(row.kept) for row in actual] == [
        b"12",
        b"34",
        b"abc",
        b"d5",
        b"",
        b"yyyy",
        b"67",
        b"89",
    ]
    assert actual[0].removed == [(1, 5)]


@pytest.mark.parametrize("min_bytes, group_limit", [(1, 2048), (12, 2048), (11, 10)])
def test_matches_brute_force_on_two_letter_alphabet(spark, min_bytes, group_limit):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randrange(50))) for _ in range(80)]
    assert_matches_brute_force(
        create_documents_df(spark, texts), min_bytes, group_limit=group_limit
    )


def test_handles_near_duplicates_and_high_frequency_line(spark):
    original = generate_text(1, 300)
    line = generate_text(2, 70)[:196]
    texts = [apply_random_edits(original, seed, 8) for seed in range(40)]
    texts += [
        f"{generate_text(seed, 30)}{line}{generate_text(seed + 1000, 30)}"
        for seed in range(100, 300)
    ]
    assert_matches_brute_force(create_documents_df(spark, texts), 200, group_limit=16)


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    long_text = generate_text(3, 120_000)
    short_text = generate_text(4, 60)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, long_text + long_text[1000:1300], long_text[-250:]]
        )
    )
    rows += [
        (-5, short_text),
        (-5, short_text),
        (-5, generate_text(5, 80)),
        (None, generate_text(6, 60)),
        (2**62, generate_text(6, 90)),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(create_documents_df(spark, rows)), 200
    )


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []
