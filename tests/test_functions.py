import hashlib
import math
import random
import struct
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import EPOCH, at, bronze_row, create_df, records
from tillstream import schemas
from tillstream.functions import instants, rules
from tillstream.functions.keys import content_key
from tillstream.functions.numbers import is_finite, shortest_text
from tillstream.functions.status import (
    FRESHNESS_THRESHOLDS,
    LATENCY_THRESHOLDS,
    delay_bucket,
)


def apply_column_function(spark, column_fn, inputs) -> list:
    df = spark.createDataFrame(pa.table({"x": list(inputs)}))
    return [row["y"] for row in records(df.select(column_fn(F.col("x")).alias("y")))]


def assert_maps(spark, column_fn, cases: dict):
    assert dict(zip(cases, apply_column_function(spark, column_fn, cases))) == cases


def test_delay_bucket_upper_bounds_are_exclusive(spark):
    cases = {
        -3: "lt_5s",
        4: "lt_5s",
        5: "5_30s",
        29: "5_30s",
        30: "30_120s",
        119: "30_120s",
        120: "gte_120s",
    }
    assert_maps(spark, delay_bucket, cases | {None: "gte_120s"})


def test_value_at_threshold_gets_more_severe_status(spark):
    assert_maps(
        spark,
        FRESHNESS_THRESHOLDS.status,
        {None: "unknown", 9: "healthy", 10: "warning", 29: "warning", 30: "critical"},
    )
    assert_maps(
        spark,
        LATENCY_THRESHOLDS.status,
        {
            -1: "healthy",
            299: "healthy",
            300: "warning",
            899: "warning",
            900: "critical",
        },
    )


def test_iso_timestamps_without_offset_default_to_utc(spark):
    valid_cases = {
        "2025-09-04T12:00:00": at(),
        "2025-09-04 12:00:00.5": at(seconds=0.5),
        "2025-09-04T12:00:00,25Z": at(seconds=0.25),
        "2025-09-04T12:00:00.123456789Z": at(seconds=0.123456),
        "2025-09-04T05:00:00-07:00": at(),
        "2025-09-04T17:30:00+0530": at(),
        "2025-09-04T14:00+02": at(),
        "2025-09-04T12:01": at(1),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    }
    invalid_inputs = [
        "",
        "soon",
        "now",
        "2025",
        "2025-09-04",
        "12:00:00",
        "1757714495404",
        "2025-02-30T10:00:00Z",
        None,
    ]
    assert_maps(
        spark,
        instants.parse_instant,
        valid_cases | dict.fromkeys([*invalid_inputs, "2025-09-04T12:00:00 PST"]),
    )


def test_date_parts_use_utc_and_round_down_before_epoch(spark):
    pre_epoch_ts = EPOCH - timedelta(microseconds=1)
    assert_maps(
        spark,
        instants.utc_date,
        {at(720): date(2025, 9, 5), pre_epoch_ts: date(1969, 12, 31)},
    )
    assert_maps(spark, instants.utc_hour, {at(720): 0, at(719.9): 23, pre_epoch_ts: 23})
    assert_maps(
        spark,
        instants.floor_to,
        {at(seconds=59.999): at(), pre_epoch_ts: EPOCH - instants.MINUTE},
    )


def test_date_range_uses_utc_midnight_boundaries(spark):
    cases = {
        at(-720, -1e-6): False,
        at(-720): True,
        at(720, -1e-6, days=1): True,
        at(720, days=1): False,
    }
    assert_maps(
        spark,
        lambda _: instants.in_date_range("x", date(2025, 9, 4), date(2025, 9, 5)),
        cases,
    )


def test_floored_and_elapsed_seconds_differ(spark):
    start = F.lit(at(seconds=0.9))
    end_times = [at(seconds=2.1), at(seconds=-5), None]
    assert apply_column_function(
        spark, lambda end: instants.seconds_between(start, end), end_times
    ) == [2, -5, None]
    assert apply_column_function(
        spark, lambda end: instants.seconds_elapsed(start, end), end_times
    ) == [1, 0, None]


@pytest.mark.parametrize(
    "length", [timedelta(0), timedelta(seconds=-60), timedelta(milliseconds=1500)]
)
def test_period_length_must_be_positive_whole_seconds(spark, length):
    with pytest.raises(ValueError, match="whole number of seconds"):
        instants.period_index("event_ts", length)


def format_double_reference(number: float) -> str:
    if 1e-3 <= number < 1e7:
        return repr(number)
    normalized = Decimal(repr(number)).normalize()
    leading_digit, *fraction_digits = normalized.as_tuple().digits
    return f"{leading_digit}.{''.join(map(str, fraction_digits)) or 0}E{normalized.adjusted()}"


def test_prices_are_formatted_with_shortest_representation(spark):
    rng = random.Random(1)
    prices = [5.0, 0.001, 0.0004, 1e7, 1.25e7, 2e23, 1e23, 2.82879384806159e17]
    prices += [round(rng.uniform(0.01, 200), 2) for _ in range(2000)]
    prices += [
        float(f"{rng.randrange(1, 10**digits)}e{rng.randint(-25, 25)}")
        for digits in [1, 4, 15] * 1000
    ]
    assert apply_column_function(spark, shortest_text, prices) == [
        format_double_reference(price) for price in prices
    ]


def test_doubles_round_trip_through_strings(spark):
    rng = random.Random(2)
    numbers = [
        number
        for number in struct.unpack("3000d", rng.randbytes(24000))
        if not math.isnan(number)
    ]
    assert [
        float(text) for text in apply_column_function(spark, shortest_text, numbers)
    ] == numbers
    assert apply_column_function(
        spark, is_finite, [1e308, -math.inf, math.nan, None]
    ) == [True, False, False, None]


def test_content_key_is_sha256_of_documented_format(spark):
    bronze_df = create_df(
        spark,
        [bronze_row(event_ts=at(seconds=9.25), sku="é"), bronze_row(price=1.25e7)],
        schemas.BRONZE,
    )
    hash_inputs = [
        "101||é||web||2025-09-04 12:00:09.25||5.0||1",
        "101||SKU001||web||2025-09-04 12:00:00||1.25E7||1",
    ]
    expected = [
        {"key": hashlib.sha256(text.encode()).hexdigest()} for text in hash_inputs
    ]
    assert records(bronze_df.select(content_key().alias("key"))) == expected


def test_each_invalid_value_violates_only_its_own_rule(spark):
    cases = [({name: None}, [f"{name}_null"]) for name in rules.REQUIRED_FIELDS] + [
        ({"qty": 0}, ["qty_not_positive"]),
        ({"price": -0.0}, ["price_not_positive"]),
        ({"price": math.nan}, ["price_nan"]),
        ({"channel": None}, ["channel_not_allowed"]),
        ({"channel": "Web"}, ["channel_not_allowed"]),
        (
            {
                "event_id": "",
                "sku": "",
                "store_id": -1,
                "price": math.inf,
                "channel": "mobile",
            },
            [],
        ),
    ]
    bronze_df = create_df(
        spark, [bronze_row(**overrides) for overrides, _ in cases], schemas.BRONZE
    )
    actual = records(
        bronze_df.select(
            rules.violated_rule_names().alias("broken"), rules.is_valid().alias("valid")
        )
    )
    assert actual == [
        {"broken": violations, "valid": not violations} for _, violations in cases
    ]
