"""Data quality rules that a Bronze row must pass to be loaded into Silver."""

import string
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.instants import shift_timestamp

# Allowed sales channels and required fields for Silver.
CHANNELS = ("web", "mobile", "store")
REQUIRED_FIELDS = ("event_id", "event_ts", "store_id", "sku", "qty", "price")


def violations() -> dict[str, Column]:
    """Map each rule name to its violation condition. Conditions are never null, so every row is valid or rejected."""
    qty = F.col("qty")
    price = F.col("price")
    channel = F.col("channel")
    return {f"{name}_null": F.isnull(name) for name in REQUIRED_FIELDS} | {
        "qty_not_positive": qty.isNotNull() & (qty <= 0),
        "price_not_positive": price.isNotNull() & (price <= 0),
        "price_nan": F.isnan(price),
        "channel_not_allowed": channel.isNull() | ~channel.isin(*CHANNELS),
    }


def is_rejected() -> Column:
    return reduce(or_, violations().values())


def is_valid(max_clock_lead_sec: int | None = None) -> Column:
    """Check that a row passes all rules and, if a limit is given, that event time leads ingestion by at most that."""
    if max_clock_lead_sec is None:
        return ~is_rejected()
    return ~is_rejected() & (
        F.col("event_ts")
        <= shift_timestamp("_ingest_ts", timedelta(seconds=max_clock_lead_sec))
    )


def violated_rule_names() -> Column:
    """Return an array of the names of the rules a row violates; empty for a valid row."""
    return F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in violations().items()))
    )


def normalize_channel(channel: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving non-ASCII letters unchanged."""
    return F.translate(F.trim(channel), string.ascii_uppercase, string.ascii_lowercase)
