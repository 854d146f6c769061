import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tillstream.errors import ConfigurationError
from tillstream.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(rows, min_words):
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - min_words + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + min_words]), doc_id
            )
    for doc_id, words in tokenized_docs:
        removed = set()
        for start in range(len(words) - min_words + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[tuple(words[start : start + min_words])] < doc_id:
                removed.update(range(start, start + min_words))
        yield doc_id, len(words), frozenset(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(docs, min_words, **options):
    actual = remove_repeated_passages(docs, min_words, **options).collect()
    removed_indices = [
        frozenset(i for span in row.removed for i in range(*span)) for row in actual
    ]
    assert Counter(
        (row.doc_id, row.n_words, removed, row.text)
        for row, removed in zip(actual, removed_indices)
    ) == Counter(brute_force_dedup(docs.select("doc_id", "text").collect(), min_words))
    assert all(
        left.end < right.start
        for row in actual
        for left, right in zip(row.removed, row.removed[1:])
    )


def test_keeps_passage_in_earliest_document_and_applies_exact_threshold(spark):
    docs = create_documents_df(
        spark, ["a b c d e", "x a\tb \n c d y", "a b c z", "A B C D", "p q r s p q r s"]
    )
    actual = sorted(remove_repeated_passages(docs, min_words=4).collect())
    assert [row.text for row in actual] == [
        "a b c d e",
        "x y",
        "a b c z",
        "A B C D",
        "p q r s p q r s",
    ]
    assert actual[1].removed == [(1, 5)]


@pytest.mark.parametrize("min_words, group_limit", [(1, 10_000), (9, 10_000), (7, 40)])
def test_two_word_vocabulary_with_longer_overlaps_between_later_documents(
    spark, min_words, group_limit
):
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)]
    assert_matches_brute_force(
        create_documents_df(spark, texts), min_words, group_limit=group_limit
    )


def test_handles_near_duplicates_and_high_frequency_passage(spark):
    original = generate_text(1, 300)
    passage = generate_text(2, 70)
    texts = [apply_random_edits(original, seed, 3) for seed in range(60)]
    texts += [
        f"{generate_text(seed, 40)} {passage} {generate_text(-seed, 40)}"
        for seed in range(100, 200)
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(create_documents_df(spark, texts), 50, group_limit=30)


def test_handles_many_repeated_word_runs_of_varying_length(spark):
    texts = [
        f"{generate_text(length, 9)} {'la ' * length} ab {generate_text(0, 50)}"
        for length in range(10, 70)
    ]
    assert_matches_brute_force(create_documents_df(spark, texts), 50, group_limit=5)


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    long_text = generate_text(3, 120_000)
    short_text = generate_text(4, 60)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                apply_random_edits(long_text, 0, 5),
                "la " * 400,
                "la " * 60,
            ]
        )
    )
    rows += [
        (-5, short_text),
        (-5, short_text),
        (-5, generate_text(5, 80)),
        (None, short_text),
        (None, generate_text(6, 60)),
        (2**62, generate_text(6, 60)),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(
            create_documents_df(spark, rows + [(90, short_text)] * 2)
        ),
        50,
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_rejects_zero_min_words(spark):
    with pytest.raises(ConfigurationError):
        remove_repeated_passages(create_documents_df(spark, []), min_words=0)
