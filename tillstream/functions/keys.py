"""Hash keys derived from event content."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.instants import format_utc_timestamp
from tillstream.functions.numbers import shortest_text

# The stored key is the SHA-256 of these fields, in this order, joined by this separator.
CONTENT_KEY_FIELDS = ("store_id", "sku", "channel", "event_ts", "price", "qty")
CONTENT_KEY_SEPARATOR = "||"


def content_key() -> Column:
    """Return a hash of the order's business fields that is stable across retries with a new event ID."""
    formatted_cols = {
        "event_ts": format_utc_timestamp("event_ts"),
        "price": shortest_text(F.col("price")),
    }
    parts = [
        formatted_cols.get(name, F.col(name).cast("string"))
        for name in CONTENT_KEY_FIELDS
    ]
    return F.sha2(F.concat_ws(CONTENT_KEY_SEPARATOR, *parts), 256)


def digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used to compare long strings without shuffling or storing them."""
    return F.unhex(F.sha2(value, 256))
