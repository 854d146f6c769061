"""Service levels: delay buckets and health thresholds for freshness and latency."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Events delayed by at least this many seconds count as slow.
SLOW_DELAY_SEC = 120

# Exclusive upper bound of each delay bucket, in seconds. SLOW_BUCKET is the catch-all.
BUCKET_UPPER_BOUNDS = {"lt_5s": 5, "5_30s": 30, "30_120s": SLOW_DELAY_SEC}
SLOW_BUCKET = "gte_120s"
DELAY_BUCKETS = (*BUCKET_UPPER_BOUNDS, SLOW_BUCKET)

HEALTHY, WARNING, CRITICAL, UNKNOWN = STATUSES = (
    "healthy",
    "warning",
    "critical",
    "unknown",
)


@dataclass(frozen=True)
class Thresholds:
    """Warning and critical thresholds in seconds. A value equal to a threshold gets the more severe status."""

    warning: int
    critical: int

    def status(self, seconds: Column) -> Column:
        return (
            F.when(seconds >= self.critical, CRITICAL)
            .when(seconds >= self.warning, WARNING)
            .when(seconds.isNotNull(), HEALTHY)
            .otherwise(UNKNOWN)
        )


# Freshness is the age of the latest event; latency is the p95 delay.
FRESHNESS_THRESHOLDS = Thresholds(warning=10, critical=30)
LATENCY_THRESHOLDS = Thresholds(warning=300, critical=900)


def delay_bucket(delay_sec: Column) -> Column:
    """Assign a delay to a bucket. Negative delays go in the first bucket and nulls in the last."""
    return F.coalesce(
        *(
            F.when(delay_sec < bound, name)
            for name, bound in BUCKET_UPPER_BOUNDS.items()
        ),
        F.lit(SLOW_BUCKET)
    )
