"""Running sums and maxima ordered by an integer column, without sorting the table in a single task.

The ordering column is split into blocks of `block_size` positions. Only the per-block aggregates go through
a global ordered scan, which gives each block its initial value; each block is then scanned independently.
If there are many blocks, additional `levels` apply the same split recursively. Positions must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_VALUE, _RUNNING = "_value", "_running"


def running_sum(
    df: DataFrame,
    value: str,
    along: str,
    name: str,
    block_size: int,
    by: Sequence[str] = (),
    levels: int = 1,
) -> DataFrame:
    """Add the cumulative sum of `value` up to and including each row's position, partitioned by `by`."""
    scanned = _PrefixScan(F.sum, block_size, by).over(
        df.withColumn(_VALUE, F.col(value)), along, levels
    )
    return scanned.withColumnRenamed(_RUNNING, name).drop(_VALUE)


def running_max(
    df: DataFrame,
    value: str,
    along: str,
    name: str,
    block_size: int,
    strictly_before: bool = False,
    levels: int = 1,
) -> DataFrame:
    """Add the maximum `value` at or before (or strictly before) each row's position; null if there is none."""
    scanned = _PrefixScan(F.max, block_size).over(
        df.withColumn(_VALUE, F.col(value)), along, levels, strictly_before
    )
    return scanned.withColumnRenamed(_RUNNING, name).drop(_VALUE)


@dataclass(frozen=True)
class _PrefixScan:
    aggregate: Callable[[str], Column]
    block_size: int
    by: Sequence[str] = ()

    def over(
        self, df: DataFrame, along: str, levels: int, strictly_before: bool = False
    ) -> DataFrame:
        """Add the running aggregate of `_VALUE` as the `_RUNNING` column."""

        def running_aggregate(partition_cols: Sequence[str]) -> Column:
            frame_bounds = (
                Window.unboundedPreceding,
                -1 if strictly_before else Window.currentRow,
            )
            window = Window.partitionBy(*partition_cols).orderBy(
                F.asc_nulls_first(along)
            )
            return self.aggregate(_VALUE).over(window.rangeBetween(*frame_bounds))

        if not levels:
            return df.withColumn(_RUNNING, running_aggregate(self.by))
        block_col = f"_block_{levels}"
        block_keys = [*self.by, block_col]
        with_block_id = df.withColumn(
            block_col, F.floor(F.col(along) / self.block_size)
        )
        totals = with_block_id.groupBy(block_keys).agg(
            self.aggregate(_VALUE).alias(_VALUE)
        )
        # Each block's initial value is a row with a null position, so it sorts first within the block.
        initial_values = self.over(
            totals, block_col, levels - 1, strictly_before=True
        ).select(*block_keys, _RUNNING)
        return (
            with_block_id.unionByName(
                initial_values.withColumnRenamed(_RUNNING, _VALUE),
                allowMissingColumns=True,
            )
            .withColumn(_RUNNING, running_aggregate(block_keys))
            .where(F.col(along).isNotNull())
            .drop(block_col)
        )
