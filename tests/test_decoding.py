"""Test JSON decoding against Python's parser. All malformed lines are synthetic test data."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    NOON,
    bronze_row,
    event_json,
    create_df,
    line_rows,
    record_row,
    records,
    values,
)
from tillstream import schemas
from tillstream.functions.json_text import (
    field_types,
    is_object,
    parse_json_object,
    get_string_field,
)
from tillstream.operators.bronze import RAW_PAYLOAD, decode_lines, decode_records
from tillstream.sources.feeds import to_topic_records

VALID_EVENT = {name: bronze_row()[name] for name in schemas.EVENT.names}
ALL_NULL_EVENT = dict.fromkeys(schemas.EVENT.names)
TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    dict: "object",
    list: "array",
}

names = st.text('ab" \\é', max_size=3)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('1{[" \\t'),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(names, children, max_size=2),
    max_leaves=4,
)


def decode_texts(spark, texts, schema=schemas.EVENT):
    return records(
        decode_lines(
            create_df(spark, line_rows(texts), schemas.RAW_LINES), schema
        ).select(schema.names)
    )


def evaluate_on_texts(spark, texts, column_fn):
    lines_df = create_df(spark, line_rows(texts), schemas.RAW_LINES)
    return [
        row["result"]
        for row in records(
            lines_df.select(column_fn(F.col("line_text")).alias("result"))
        )
    ]


def parse_json_dict(text):
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_invalid_field_is_null_and_other_fields_are_preserved(spark):
    invalid_fields = [
        {"store_id": "101"},
        {"store_id": 2**31},
        {"qty": 1.0},
        {"qty": True},
        {"qty": {"price": 1}},
        {"price": "NaN"},
        {"price": [5]},
        {"event_ts": 1757714495404},
        {"sku": None},
    ]
    assert decode_texts(spark, [event_json(**field) for field in invalid_fields]) == [
        VALID_EVENT | dict.fromkeys(field) for field in invalid_fields
    ]


def test_string_fields_accept_any_value_and_names_are_case_sensitive(spark):
    texts = [
        event_json(7, sku={"a": [1, None]}, price=3, note="x"),
        '{"Channel": "web", "sku": " é "}',
    ]
    expected = [
        VALID_EVENT | {"event_id": "7", "sku": '{"a":[1,null]}', "price": 3.0},
        ALL_NULL_EVENT | {"sku": " é "},
    ]
    assert decode_texts(spark, texts) == expected


def test_numbers_outside_double_range_are_null(spark):
    texts = ['{"price": 1e999, "discount": -1e999, "qty": 2}', '{"price": 1e308}']
    rows = decode_texts(spark, texts, schemas.EXTENDED_EVENT)
    assert [(row["price"], row["discount"], row["qty"]) for row in rows] == [
        (None, None, 2),
        (1e308, None, None),
    ]


def test_string_field_preserves_numeric_literal(spark):
    numbers = [
        "1e2",
        "1.50",
        "-0",
        "1E+999",
        "123456789012345678901.5",
        "123456789012345678902.5",
        "1" * 30,
    ]
    texts = [
        f'{{"note": "a \\" 7.0", "event_id": {number}, "x": [-1.0], "sku": "1.50"}}'
        for number in numbers
    ]
    assert decode_texts(spark, texts) == [
        ALL_NULL_EVENT | {"event_id": number, "sku": "1.50"} for number in numbers
    ]


def test_string_field_preserves_nested_numeric_literals(spark):
    nested_values = [
        '{"a":1.50,"b":[1e2,-0,"2.50"],"3":null}',
        "[1E+999,123456789012345678901.5]",
        "{}",
    ]
    texts = [
        f'{{"event_id": {value}, "sku": "[1.50, \\"2\\"]"}}' for value in nested_values
    ]
    assert decode_texts(spark, texts) == [
        ALL_NULL_EVENT | {"event_id": value, "sku": '[1.50, "2"]'}
        for value in nested_values
    ]


def test_string_array_with_non_string_element_is_null(spark):
    tag_lists = [
        [1, {"a": 2}],
        ["a", True],
        ["a", ["b"]],
        ["1", '{"a": 2}', "", ' "'],
        ["a", None],
        [],
    ]
    rows = decode_texts(
        spark, [event_json(tags=tags) for tags in tag_lists], schemas.EXTENDED_EVENT
    )
    assert [row["tags"] for row in rows] == [None, None, None, *tag_lists[3:]]


def test_input_cannot_spoof_end_of_text_sentinel(spark):
    assert decode_texts(
        spark, ['{"event_id":"x"},{"_tillstream_end_of_text":1,"_end_":1}] junk']
    ) == [ALL_NULL_EVENT]


def test_blank_lines_are_dropped_and_other_non_objects_decode_to_nulls(spark):
    valid_json = event_json()
    invalid_lines = [
        valid_json[:-1],
        valid_json + "x",
        valid_json + "]",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        "null",
        "42",
    ]
    assert decode_texts(
        spark,
        ["", " \t", *invalid_lines, valid_json.replace('"', "'"), f" {valid_json}\r"],
    ) == [ALL_NULL_EVENT] * 9 + [VALID_EVENT]


def test_object_detection_matches_python_parser_on_fuzzed_lines(spark):
    rng = random.Random(3)
    valid_json = event_json(
        sku='a"\\b',
        device={"kind": "till", "build": 3},
        tags=["a", "b"],
        note=[{"x": -1.5e3}],
    )
    texts = []
    for _ in range(20_000):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*'{}[]",:\\0-.e \t', "", ""])
                + text[pos + rng.choice([0, 1, 1, 9]) :]
            )
        texts.append(text)
    expected = [parse_json_dict(text) is not None for text in texts]

    def find_mismatches(column_fn):
        return [
            text
            for text, actual, expected_value in zip(
                texts, evaluate_on_texts(spark, texts, column_fn), expected
            )
            if actual != expected_value
        ]

    assert find_mismatches(is_object) == []
    assert (
        find_mismatches(
            lambda text: parse_json_object(text, schemas.EXTENDED_EVENT).isNotNull()
        )
        == []
    )
    assert find_mismatches(lambda text: field_types(text).isNotNull()) == []


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.tuples(names, json_values), max_size=4), min_size=20, max_size=30
    )
)
def test_field_types_match_python_parser(spark, objects):
    texts = [
        "{" + ",".join(f"{json.dumps(k)}:{json.dumps(v)}" for k, v in members) + "}"
        for members in objects
    ]
    for text, actual in zip(texts, evaluate_on_texts(spark, texts, field_types)):
        expected = [
            (name, TYPE_NAMES.get(type(value), "null"))
            for name, value in json.loads(text).items()
        ]
        assert sorted(tuple(member.values()) for member in actual) == sorted(expected)


def test_numeric_type_is_inferred_from_literal_format(spark):
    cases = {
        "-0": "integer",
        "9" * 45: "integer",
        "1.0": "decimal",
        "1e2": "decimal",
        "1E999": "decimal",
    }
    actual = evaluate_on_texts(
        spark, [f'{{"n": {number}}}' for number in cases], field_types
    )
    assert [members[0]["json_type"] for members in actual] == list(cases.values())


def test_get_string_field_returns_only_top_level_strings(spark):
    cases = {
        '{"id": "7"}': "7",
        '{"id": ""}': "",
        '{"id": 7}': None,
        '{"x": {"id": "a"}}': None,
        '{"id": "a"': None,
    }
    assert evaluate_on_texts(
        spark, list(cases), lambda text: get_string_field(text, "id")
    ) == list(cases.values())


def test_bronze_retains_raw_payload_on_parse_failure(spark):
    payloads = [
        event_json().encode(),
        event_json(event_ts="soon").encode(),
        b'{"sku": "\xc3("}',
        b"",
        None,
    ]
    decoded_df = decode_records(
        create_df(
            spark,
            [record_row(*pair) for pair in enumerate(payloads)],
            schemas.TOPIC_RECORDS,
        )
    )
    expected = [
        (0, "SKU001", None),
        (1, "SKU001", payloads[1]),
        (2, None, payloads[2]),
        (3, None, b""),
    ]
    assert values(decoded_df, "msg_offset", "sku", RAW_PAYLOAD) == expected


def test_converts_kafka_rows_to_topic_records(spark):
    schema_ddl = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "orders", 0, 7, NOON, 0)], f"{schema_ddl}, timestampType int"
    )
    assert records(to_topic_records(kafka_df)) == [record_row(7)]
