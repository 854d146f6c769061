"""Datasets for the monitoring dashboard."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.instants import DAY
from tillstream.lake import Lake
from tillstream.operators import serving
from tillstream.operators.gold import METRICS
from tillstream.sources.tables import read_date_range, require_path
from tillstream.sources.window_tables import get_latest_committed_date
from tillstream.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Returns the current time in UTC.
Clock = Callable[[Lake], datetime]


def wall_clock(lake: Lake) -> datetime:
    return datetime.now(UTC)


def last_write(lake: Lake) -> datetime:
    """Return the health table's last write time, which serves as the current time for a static table."""
    (micros,) = lake.read_gold(METRICS).agg(F.unix_micros(F.max("computed_at"))).first()
    return (
        wall_clock(lake)
        if micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
    )


class Dashboard:
    """Rereads the health table for each dataset, and logs the dataset's name, outcome and row count.

    For a date-partitioned table, only the required partitions are listed and read. Each dataset is materialized
    once as a snapshot, so the logged row count matches the rows displayed.
    """

    def __init__(self, lake: Lake, clock: Clock = wall_clock):
        self._lake = lake
        self._clock = clock
        self._path = lake.gold(METRICS)

    def headline(self) -> DataFrame:
        """Return the latest window's metrics and statuses, or no rows if the table is empty."""

        def build(now: datetime) -> DataFrame:
            latest = get_latest_committed_date(self._lake.spark, self._path)
            return serving.headline(
                self._from_date(latest) if latest else self._lake.read_gold(METRICS),
                F.lit(now),
            )

        return self._load("headline", build)

    def trend(self, spans: Sequence[int] | None = None) -> DataFrame:
        """Return the chart series for each lookback span in days, defaulting to the configured span."""
        spans = spans or [self._lake.settings.dashboard_days]
        return self._load(
            "trend",
            lambda now: serving.trend(
                self._last_days(now, max(spans)), F.lit(now), spans
            ),
        )

    def recent_rows(self, days: int | None = None) -> DataFrame:
        """Return the most recent rows underlying the charts."""
        days = days or self._lake.settings.dashboard_days
        return self._load(
            "recent_rows",
            lambda now: serving.recent_rows(
                self._last_days(now, days), F.lit(now), days
            ),
        )

    def _load(self, name: str, build: Callable[[datetime], DataFrame]) -> DataFrame:
        try:
            require_path(self._lake.spark, self._path, "The health table")
            dataset = materialize(build(self._clock(self._lake)))
            row_count = dataset.count()
        except Exception as error:
            logger.error("query=%s outcome=failed error=%s", name, error)
            raise
        logger.info(
            "query=%s outcome=%s rows=%d",
            name,
            "ok" if row_count else "no_data",
            row_count,
        )
        return dataset

    def _last_days(self, now: datetime, days: int) -> DataFrame:
        is_partitioned = (
            get_latest_committed_date(self._lake.spark, self._path) is not None
        )
        return (
            self._from_date(now.date() - days * DAY)
            if is_partitioned
            else self._lake.read_gold(METRICS)
        )

    def _from_date(self, start_date: date) -> DataFrame:
        return read_date_range(
            self._lake.spark, self._path, METRICS.schema, start_date, date.max
        )
