"""Merge-on-read corrections to a Silver table whose files must stay immutable because streams write or read them.

A revision adds rows in separate directories and logically deletes the rows of specific job runs and event dates.
It becomes visible only when published, by atomically replacing a single pointer file.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillstream.sources import files, versions

_REVISIONS = "_revisions"
_DESCRIPTION = "revision.json"


@dataclass(frozen=True)
class RunExclusion:
    """Excludes rows written by the given job runs with an event date from `first` to `last`, inclusive."""

    first: str
    last: str
    run_ids: list[str]

    def covers(self) -> Column:
        return F.col("event_date").between(self.first, self.last) & F.col(
            "_run_id"
        ).isin(self.run_ids)


@dataclass(frozen=True)
class Revision:
    """A table's cumulative corrections, oldest first. An uncorrected table has an empty revision with no name."""

    additions: list[str] = field(default_factory=list)
    withdrawals: list[RunExclusion] = field(default_factory=list)

    @property
    def name(self) -> str | None:
        return self.additions[-1] if self.additions else None

    def successor(self, exclusions: list[RunExclusion]) -> "Revision":
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return Revision([*self.additions, name], [*self.withdrawals, *exclusions])

    def row_folders(self, table: str) -> list[str]:
        return [files.join(table, _REVISIONS, name, "rows") for name in self.additions]

    def new_id_folders(self, table: str) -> list[str]:
        """Return each addition's directory of IDs new to the table, which its streaming writer never processed."""
        return [
            files.join(table, _REVISIONS, name, "new_ids") for name in self.additions
        ]

    def keeps(self) -> Column:
        is_excluded = reduce(
            or_, (exclusion.covers() for exclusion in self.withdrawals), F.lit(False)
        )
        return ~F.coalesce(is_excluded, F.lit(False))


def current(spark: SparkSession, table: str) -> Revision:
    revision_dir = versions.get_current_path(spark, files.join(table, _REVISIONS))
    if revision_dir is None:
        return Revision()
    manifest = json.loads(
        files.read_text(spark, files.join(revision_dir, _DESCRIPTION))
    )
    return Revision(
        manifest["additions"],
        [RunExclusion(**fields) for fields in manifest["withdrawals"]],
    )


def publish(spark: SparkSession, table: str, revision: Revision) -> None:
    revision_dir = files.join(table, _REVISIONS, revision.name)
    files.write_text(
        spark, files.join(revision_dir, _DESCRIPTION), json.dumps(asdict(revision))
    )
    versions.publish(spark, revision_dir)
