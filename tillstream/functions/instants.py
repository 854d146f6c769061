"""UTC date and timestamp helpers. Arithmetic uses epoch values to stay independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions import ColumnOrName

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MINUTES_PER_DAY = DAY // MINUTE

_DATE_TO_MINUTE = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS = r"(?::\d\d(?:[.,]\d+)?)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(length: timedelta) -> int:
    return length // timedelta(microseconds=1)


def as_interval(length: timedelta) -> str:
    return f"{_whole_seconds(length)} seconds"


def period_index(instant: ColumnOrName, length: timedelta = MINUTE) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / _whole_seconds(length))


def period_start(index: Column, length: timedelta = MINUTE) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(index * _whole_seconds(length))


def floor_to(instant: ColumnOrName, length: timedelta = MINUTE) -> Column:
    return period_start(period_index(instant, length), length)


def period_end(instant: ColumnOrName, length: timedelta = MINUTE) -> Column:
    """Return the exclusive end of the period containing a timestamp."""
    return period_start(period_index(instant, length) + 1, length)


def shift_timestamp(instant: ColumnOrName, delta: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(delta))


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_index(instant, DAY).cast("int"))


def in_date_range(instant: str, start: date, end: date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range, in a form that allows Parquet predicate pushdown."""
    return F.col(instant).between(
        datetime.combine(start, time.min, UTC), datetime.combine(end, time.max, UTC)
    )


def utc_hour(instant: ColumnOrName) -> Column:
    return F.pmod(period_index(instant, HOUR), F.lit(24)).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` after flooring both to seconds. The result is negative if `end` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def seconds_elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds elapsed from `start` to `end`, clamped at 0, or null if either is null."""
    seconds = F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1_000_000)
    )
    return F.when(seconds < 0, 0).otherwise(seconds)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for any other input.

    A plain Spark cast would accept a bare year or time of day and interpret it in the session time zone.
    """
    local_pattern = _DATE_TO_MINUTE + _SECONDS
    with_offset = F.when(text.rlike(rf"{local_pattern}{_OFFSET}\z"), text).when(
        text.rlike(rf"{local_pattern}\z"), F.concat(text, F.lit("Z"))
    )
    with_seconds = F.regexp_replace(with_offset, rf"{_DATE_TO_MINUTE}(?!:)", "$0:00")
    normalized = F.replace(with_seconds, F.lit(","), F.lit("."))
    return F.coalesce(
        with_offset.try_cast("timestamp"), normalized.try_cast("timestamp")
    )


def format_utc_timestamp(instant: ColumnOrName) -> Column:
    """Format a timestamp in UTC without trailing fractional zeros, e.g. 2025-01-31 08:05:09.25."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch).cast("string")


def _whole_seconds(length: timedelta) -> int:
    seconds, remainder = divmod(length, timedelta(seconds=1))
    if seconds < 1 or remainder:
        raise ValueError(
            f"a period must last a positive whole number of seconds, not {length}"
        )
    return seconds
