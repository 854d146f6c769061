import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tillstream.errors import ConfigurationError
from tillstream.llm import simhash


def slow_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    components = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in components else [root_id]
        components.setdefault(root_id, root_id)
        for doc_id in queue:
            for other_id, value in fingerprints.items():
                if (
                    other_id not in components
                    and (value ^ fingerprints[doc_id]).bit_count() <= max_distance
                ):
                    components[other_id] = root_id
                    queue.append(other_id)
    return components


def test_fingerprints_match_bitwise_majority_vote(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "ÀB\xa0c d\x1ce f",
        "a b c d",
        "a a a a a b",
        generate_text(0, 30_000),
    ]
    actual = sorted(
        create_documents_df(spark, texts)
        .select("doc_id", simhash.fingerprint("text"))
        .collect()
    )
    assert [value % 2**64 for _, value in actual] == list(map(slow_fingerprint, texts))


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    actual, expected = (
        create_documents_df(spark, ["A  b\nc"])
        .select(simhash.fingerprint("text"), F.xxhash64(F.lit("a b c")))
        .first()
    )
    assert actual == expected


@pytest.mark.parametrize("max_distance, bucket_limit", [(0, 512), (3, 512), (3, 60)])
def test_clusters_match_brute_force_even_with_split_buckets(
    spark, max_distance, bucket_limit
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(20)]
    centre = rng.getrandbits(64)
    for _ in range(150):
        values.append(
            flip_random_bits(rng.choice(values[-3:]), rng.choice([0, 3, 3, 4]))
        )
    values += [flip_random_bits(centre, rng.randrange(7)) for _ in range(300)] + [
        centre
    ] * 200
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    ).coalesce(2)
    actual = simhash.cluster_fingerprints(
        fingerprints_df, max_distance, bucket_limit
    ).collect()
    assert sorted((row.doc_id, row.component_id) for row in actual) == sorted(
        brute_force_components(fingerprints, max_distance).items()
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    long_text = generate_text(1, 5000)
    other_text = generate_text(2, 100)
    rows = [
        (7, long_text),
        (3, apply_random_edits(long_text, 0, 1)),
        (9, long_text.upper()),
        (4, other_text),
        (4, other_text),
        (None, other_text),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (6, None), (5, ""), (8, " \n")])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(deduplicated_df.collect()) == Counter(
        {row for row in docs.collect() if row.doc_id in (3, 4, 5, None)}
    )


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_rejects_bucket_limit_too_small_for_splitting_to_terminate(spark):
    with pytest.raises(ConfigurationError):
        simhash.cluster_fingerprints(
            create_documents_df(spark, []), max_distance=3, bucket_limit=7
        )
