"""Predicates and formatting for floating-point columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def shortest_text(number: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, e.g. 5.0, 1.25E7, 4.0E-4.

    Before Java 19, casting to string adds extra digits to some very large or small values (1.9999999999999998E23
    for 2.0E23), which would make derived keys depend on the JVM version.
    """
    candidates = [
        F.format_string(f"%.{precision}E", number) for precision in (14, 15, 16)
    ]
    round_trip_text = F.coalesce(
        *(F.when(text.try_cast("double") == number, text) for text in candidates)
    )
    scientific = F.regexp_replace(
        round_trip_text, r"(\.\d+?)0*E\+?(-?)0*(\d+)", "$1E$2$3"
    )
    has_exponent = (
        is_finite(number)
        & (number != 0)
        & ((F.abs(number) >= 1e7) | (F.abs(number) < 1e-3))
    )
    return F.when(has_exponent, scientific).otherwise(number.cast("string"))
