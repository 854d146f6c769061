"""All names, addresses and numbers in these tests are synthetic."""

import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillstream.llm import personal_data
from tillstream.llm.data_patterns import find_pattern_spans
from tillstream.llm.mentions import SKIP_EDGE
from tillstream.llm.skip_chain import SkipChainCrf, TokenGraph

HELD_OUT_EXAMPLES = [
    "Prof. [name:Ines Duarte] teaches in Porto. Students like [name:Duarte]. Porto is windy.",
    "[name:Kowalski] arrived first. Nobody expected Mr [name:Kowalski], least of all in Warsaw.",
    "Hi [name:Yusuf], the Quarterly Report is ready. Thanks again, [name:YUSUF].",
    "Her name is [name:Greta Lind]. [name:Lind] runs Harbour Logistics.",
    "[name:Bruno] wrote back from bruno.k@example.com on Tuesday.",
    "Mobile: [phone:0171 5550123]. I repeat, [phone:0171/5550123]. We sold 3400 units in 2021.",
    "You can dial +33 1 99 00 4477, or [phone:4477] from the lobby.",
    "Your card [card:4000-0000-0000-0003] has expired. Invoice 7730019928374650 is open.",
    "Mountains Rise. Rivers Fall. Mountains erode. The Mozilla Public License applies from 2012-01-03.",
    "Hello world. Write to support@example.com. Support answers fast.",
]


def plain_matches(text):
    def passes_luhn(digits):
        return (
            sum(
                int(c)
                for i, d in enumerate(reversed(digits))
                for c in str(int(d) * (1 + i % 2))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def get_inferred_spans(texts, model):
    return [
        sorted(span[:3] for span in spans if not span[3])
        for spans in personal_data.find_spans(texts, model)
    ]


FRAGMENTS = [
    *"a_@.+- (0é😀\n",
    "@b.c",
    "1.2",
    ".255",
    ".256",
    "4111",
    "1111 1111",
    "+1 555",
    "Mr ",
    "Ann",
    "card ",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=4)
)
def test_pattern_spans_match_reference_regexes_and_are_batch_independent(texts):
    model = personal_data.default_model()
    actual = personal_data.find_spans(texts, model)
    assert [[span[:3] for span in spans if span[3]] for spans in actual] == list(
        map(plain_matches, texts)
    )
    assert actual == [personal_data.find_spans([text], model)[0] for text in texts]


def test_offsets_use_code_points_and_invalid_matches_are_not_retried():
    assert find_pattern_spans("😀 a@b.c_d@e.f") == [("email", 2, 7), ("email", 7, 13)]
    assert find_pattern_spans("999.1.2.3.4 x 7 4111 1111 1111 1111 x +1 234") == []
    assert find_pattern_spans("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]


def test_labels_held_out_examples_correctly():
    texts, spans = map(
        list, zip(*map(personal_data.parse_annotated, HELD_OUT_EXAMPLES))
    )
    assert get_inferred_spans(texts, personal_data.default_model()) == list(
        map(sorted, spans)
    )


@pytest.mark.parametrize(
    "line",
    [
        "Dr. [name:Okafor] is away. If it is urgent, ask [name:okafor] anyway.",
        "Write to sara.quinn@example.org, and [name:sara quinn] will answer.",
        "Prof. [name:Ines Duarte] teaches here. Teaches well, too: [name:ines duarte] teaches daily.",
        "Dear [name:Yusuf], welcome." + " We told [name:yusuf] twice." * 50,
        "Rivers rise, and rivers fall. It took 5 ms longer, so hello rivers.",
    ],
)
def test_lowercase_mention_inherits_label_of_original_mention(line):
    text, spans = personal_data.parse_annotated(line)
    assert get_inferred_spans(
        [text, "ask okafor or sara quinn"], personal_data.default_model()
    ) == [sorted(spans), []]


def test_fit_learns_names_in_lowercase_and_caseless_scripts(spark):
    rows = [
        personal_data.parse_annotated(f"see dr. [name:holm{letter}] next week")
        for letter in "abcdefghijklmnop"
    ]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    model = personal_data.fit(spark.createDataFrame(rows, schema))
    for name in ("okafor", "كريم"):
        text, spans = personal_data.parse_annotated(
            f"then dr. [name:{name}] left early, so ask [name:{name}] later"
        )
        assert get_inferred_spans([text], model) == [spans]


def test_skip_edges_propagate_single_cue_to_all_distant_mentions():
    text = f"Olga Marsh left. {generate_text(0, 200)}. " * 300 + "Ask Dr. Olga Marsh."
    model = personal_data.default_model()
    linear_crf = SkipChainCrf(
        model.weights,
        model.edge_weights * (np.arange(2) != SKIP_EDGE)[:, None],
        model.pairings,
    )
    assert [
        text[start:end] for _, start, end in get_inferred_spans([text], model)[0]
    ] == ["Olga Marsh"] * 301
    assert len(get_inferred_spans([text], linear_crf)[0]) == 1
    assert get_inferred_spans([text.replace("Dr. ", "")], model) == [[]]


@pytest.mark.parametrize(
    "edges, tolerance",
    [([(0, 1), (1, 2), (1, 3)], 1e-9), ([(0, 1), (1, 2), (2, 3), (0, 3)], 0.01)],
)
def test_belief_propagation_marginals_match_exact_enumeration(edges, tolerance):
    rng = np.random.default_rng(0)
    edge_types = np.arange(len(edges)) % 2
    crf = SkipChainCrf(
        rng.normal(size=(4, 3)), np.array([[0.8], [-0.5]]), np.eye(3)[None]
    )
    graph = TokenGraph(
        np.arange(4)[:, None],
        np.ones((4, 1)),
        np.ones((4, 3), bool),
        *np.array(edges).T,
        edge_types,
    )
    exact = np.zeros((4, 3))
    for labels in itertools.product(range(3), repeat=4):
        edge_score = sum(
            crf.edge_weights[kind, 0] * (labels[a] == labels[b])
            for kind, (a, b) in zip(edge_types, edges)
        )
        exact[range(4), labels] += np.exp(
            crf.weights[range(4), labels].sum() + edge_score
        )
    assert crf.marginals(graph)[0] == pytest.approx(
        exact / exact.sum(axis=1, keepdims=True), abs=tolerance
    )


def test_fit_learns_patterns_missing_from_seed_data(spark):
    rows = [
        personal_data.parse_annotated(f"it was [card:{9000_0000_0000_0000 + 10 * i}]")
        for i in range(60)
    ]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    annotated_df = spark.createDataFrame([*rows, (None, None)], schema)
    assert get_inferred_spans(
        ["so 1234567812345678"], personal_data.default_model()
    ) == [[]]
    assert get_inferred_spans(
        ["so 1234567812345678"], personal_data.fit(annotated_df)
    ) == [[("card", 3, 19)]]


def test_redact_handles_edge_case_long_and_duplicate_rows_with_conflicting_columns(
    spark,
):
    filler = "a" * 1_000_000 + " " + "7" * 1_000_000 + " x "
    cases = [("Dear Ann, use 10.0.0.1. Ann", "Dear <NAME>, use <IP>. <NAME>")] * 2
    cases += [
        ("+4222222222222!", "<PHONE>!"),
        (filler + "é a@b.c", filler + "é <EMAIL>"),
    ]
    cases += zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)
    docs = with_conflicting_columns(
        create_documents_df(spark, [before for before, _ in cases])
    ).withColumn("n_chars", F.lit(-1))
    redacted_df = personal_data.redact(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert sorted(
        map(tuple, redacted_df.select("doc_id", "text", "n_chars", "spans").collect())
    ) == [
        (i, after, -1 if after == before else len(after), "own spans")
        for i, (before, after) in enumerate(cases)
    ]
    assert personal_data.redact(create_documents_df(spark, [])).collect() == []
