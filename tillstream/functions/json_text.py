"""Strict parsing of string columns expected to contain a single JSON object."""

import math
import secrets
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated per process to avoid collisions with input data.
_SENTINEL_KEY = f"_end_{secrets.token_hex(12)}"
_SENTINEL_FIELD = StructField(_SENTINEL_KEY, StringType())

# Match, respectively, values whose numbers Spark may have coerced through doubles, and the next unquoted number.
_MAYBE_COERCED_PATTERN = r'\A(?:-?\d+\.\d+(?:E-?\d+)?|0|"-?Infinity")\z|\A[\[{]'
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def is_blank(text: Column) -> Column:
    return ~text.rlike(r"\S")


def try_decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct of the schema's fields, each null if missing or of the wrong type.

    The struct itself is null unless the text is exactly one complete JSON object.
    """
    is_flat = not any(
        isinstance(field.dataType, (ArrayType, MapType, StructType)) for field in schema
    )

    # Spark can treat a syntax error inside a value as a type mismatch and keep parsing, so validate
    # the syntax separately whenever a field may have failed to parse.
    def null_if_malformed(parsed: Column) -> Column:
        all_fields_parsed = reduce(
            and_, (parsed[name].isNotNull() for name in schema.names), F.lit(is_flat)
        )
        return F.when(all_fields_parsed | is_object(text), parsed)

    return _let(
        _parse_single_value(text, StructType([*schema, _SENTINEL_FIELD])),
        null_if_malformed,
    )


def get_strict_field(text: Column, parsed: Column, field: StructField) -> Column:
    """Extract a field from the `parse_json_object` result for `text`, with stricter type handling than Spark's.

    Return null for doubles that overflow and for string arrays containing anything other than strings or nulls.
    Numbers in a string field keep their original formatting at any depth. Only rows that may need it are reparsed.
    """
    value = parsed[field.name]
    if field.dataType == DoubleType():
        return F.when(F.abs(value) < math.inf, value)
    if field.dataType == StringType():
        numbers_quoted = F.regexp_replace(
            text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL_KEY}$2"'
        )
        quoted_value = F.from_json(numbers_quoted, StructType([field]))[field.name]
        original_value = F.regexp_replace(
            quoted_value, f'"?{_SENTINEL_KEY}([^"]*)"?', "$1"
        )
        return F.when(value.rlike(_MAYBE_COERCED_PATTERN), original_value).otherwise(
            value
        )
    if field.dataType == ArrayType(StringType()):
        tagged_name = f" {field.name}"
        items = F.from_json(
            _tag_strings(text), StructType([StructField(tagged_name, field.dataType)])
        )[tagged_name]
        return F.when(
            value.isNotNull()
            & F.forall(F.array_compact(items), lambda item: item.startswith(" ")),
            value,
        )
    return value


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object."""
    return _parse_single_value(text, StructType([_SENTINEL_FIELD])).isNotNull()


def get_string_field(text: Column, name: str) -> Column:
    """Return a top-level field if it is a JSON string, otherwise null."""
    value = parse_json_object(text, StructType([StructField(name, VariantType())]))[
        name
    ]
    return _let(
        value,
        lambda variant: F.when(
            F.schema_of_variant(variant) == "STRING", variant.cast("string")
        ),
    )


def field_types(text: Column) -> Column:
    """Return an array of (field, json_type) for the top-level keys, keeping the last occurrence of duplicate keys."""
    reversed_entries = F.reverse(
        F.map_entries(
            _parse_single_value(_tag_strings(text), MapType(StringType(), StringType()))
        )
    )

    def deduplicate_keys(entries: Column) -> Column:
        return _let(
            entries["key"],
            lambda keys: F.when(
                F.size(F.array_distinct(keys)) == F.size(keys), entries
            ).otherwise(
                F.filter(
                    entries,
                    lambda entry, index: F.array_position(keys, entry["key"])
                    == index + 1,
                )
            ),
        )

    def describe_field(entry: Column) -> Column:
        name = F.replace(F.substr(entry["key"], F.lit(2)), F.lit('" '), F.lit('"'))
        return F.struct(
            name.alias("field"), _tagged_value_type(entry["value"]).alias("json_type")
        )

    return F.transform(_let(reversed_entries, deduplicate_keys), describe_field)


def _tag_strings(text: Column) -> Column:
    """Insert a space after every quote so JSON strings can be identified after parsing.

    Spark parses "6" and 6 to the same string. The added space prefixes each string and is plain whitespace elsewhere.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def _tagged_value_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )


def _parse_single_value(text: Column, data_type: DataType) -> Column:
    """Parse a single JSON value, returning null if there is trailing content.

    `from_json` stops after the first value, so the text is wrapped in an array that must parse to
    exactly two elements: the value and a sentinel.
    """
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":"yes"}}]'))
    return _let(
        F.from_json(wrapped_json, ArrayType(data_type), _STRICT_JSON_OPTIONS),
        lambda items: F.when(
            (F.size(items) == 2) & F.get(items, 1)[_SENTINEL_KEY].isNotNull(),
            F.get(items, 0),
        ),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it multiple times."""
    return F.transform(F.array(value), func)[0]
