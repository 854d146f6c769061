"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Documents in a source are assigned consecutive intervals whose lengths are their expected copy counts. The intervals
are shifted by one random offset, and a document is sampled once per integer in its interval. Documents are ordered
by size, so a source's sampled word count differs from its target by less than the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.errors import ConfigurationError
from tillstream.functions import ColumnOrName
from tillstream.llm.runtime import materialize

# Number of hash buckets used to spread documents with the same source and size across tasks.
NUM_BUCKETS = 1024

# Sum weights and expected copies as decimals so that results do not depend on summation order.
_WEIGHT_TYPE = "decimal(38,18)"
_COPIES_TYPE = "decimal(18,12)"
_POSITION_TYPE = "decimal(32,12)"
_OFFSET_STEPS = 10**12


@dataclass(frozen=True)
class MixConfig:
    """Allocate `budget` times the corpus size by `weight`, capping each source at `max_epochs` times its own size.

    `weight` is evaluated on one row per source, with the columns `source`, `source_size` and `source_no`.
    `source_no` is a zero-based index in code-point order, nulls last.
    """

    weight: Column
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ConfigurationError(
                "a mix needs a budget of 0 or more and at least one epoch"
            )


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Column:
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(default_weight)
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign the weights round-robin to sources in code-point order, nulls last."""
    return F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("source_no") % len(weights)).cast("int"),
    )


def word_count(text: ColumnOrName) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def plan_mix(
    docs_df: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Return each row's `doc` (a struct of the `carried` columns), `size`, `source_size`, source `target` and `copies`.

    `size` defaults to the word count. A null source is treated like any other source. Null or empty texts and
    sources without a positive weight get zero copies. Duplicate rows and rows with a null id are sampled normally.
    Ties are broken by id and text hash, so reruns are deterministic. Empty input returns no rows.
    """
    tie_break = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    sized_df = docs_df.select(
        F.struct(*carried).alias("doc"),
        F.struct("source").alias("group"),
        (
            word_count("text")
            if size is None
            else F.coalesce(size.cast("long"), F.lit(0))
        ).alias("size"),
        F.pmod(F.xxhash64(tie_break, F.lit(config.seed)), F.lit(NUM_BUCKETS)).alias(
            "lane"
        ),
        tie_break.alias("tie_break"),
    )
    # These rows are read twice. Without the text column, materializing is far cheaper than recomputing the sizes.
    if "text" not in sized_df.select("doc.*").columns:
        sized_df = materialize(sized_df, "mix-sizes")
    bucket_keys = ["group", "size", "lane"]
    offsets_df = _compute_bucket_offsets(
        materialize(sized_df.groupBy(bucket_keys).count(), "mix-cells"), config
    )
    start = F.col("cell_start") + _exclusive_running_sum(
        F.col("expected"), bucket_keys, "tie_break"
    )
    return (
        sized_df.join(offsets_df, bucket_keys)
        .withColumn("start", start)
        .withColumn(
            "copies",
            (F.floor(F.col("start") + F.col("expected")) - F.floor("start")).cast(
                "int"
            ),
        )
        .select("doc", "size", "source_size", "target", "copies")
    )


def mix(docs_df: DataFrame, config: MixConfig, size: Column | None = None) -> DataFrame:
    """Repeat each row by its copy count from `plan_mix`, adding a one-based `copy_no` that replaces any existing one."""
    sampled_df = plan_mix(docs_df.drop("copy_no"), config, size).where(
        F.col("copies") > 0
    )
    return sampled_df.select(
        "doc.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
    )


def with_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` column to a DataFrame with one row per `source` and its `source_size`.

    Water-filling redistributes the excess of capped sources until the size per unit weight converges. Each iteration
    needs only three sums, so sources are never gathered in one task and can be as numerous as the documents.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * config.max_epochs
    weighted_df = _with_source_index(sources_df).withColumn(
        "weight", F.greatest(config.weight.cast(_WEIGHT_TYPE), F.lit(0))
    )
    weighted_df = materialize(weighted_df, "mix-sources")

    def compute_next_level(level: float) -> float:
        is_capped = capacity <= weight * level
        remaining_budget = F.sum("source_size") * float(config.budget) - F.zeroifnull(
            F.sum(F.when(is_capped, capacity))
        )
        return (
            weighted_df.agg(
                F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
            ).first()[0]
            or 0.0
        )

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    return weighted_df.withColumn(
        "target", F.least(capacity.cast("double"), weight * level)
    )


def _with_source_index(sources_df: DataFrame) -> DataFrame:
    """Add `source_no` using range partitioning, so only the partition counts go through a global window."""
    sort_order = F.asc_nulls_last("source")
    partitioned_df = materialize(
        sources_df.repartitionByRange(sort_order).withColumn(
            "range", F.spark_partition_id()
        ),
        "mix-ranges",
    )
    offsets_df = (
        partitioned_df.groupBy("range")
        .count()
        .select(
            "range", _exclusive_running_sum(F.col("count"), [], "range").alias("start")
        )
    )
    source_index = (
        F.col("start").cast("long")
        + F.row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    return partitioned_df.join(offsets_df, "range").select(
        *sources_df.columns, source_index.alias("source_no")
    )


def _compute_bucket_offsets(
    bucket_counts_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the start offset of each (source, size, lane) bucket within its source, ordered by `size`, then `lane`."""
    size_counts_df = bucket_counts_df.groupBy("group", "size").agg(
        F.sum("count").alias("count")
    )
    totals_df = size_counts_df.groupBy("group").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    sources_df = with_source_targets(
        totals_df.withColumn("source", F.col("group.source")), config
    )
    expected_copies = (
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0)
        .cast(_COPIES_TYPE)
    )
    offset = (
        F.pmod(F.xxhash64("source", F.lit(config.seed)), F.lit(_OFFSET_STEPS))
        / _OFFSET_STEPS
    ).cast(_COPIES_TYPE)
    interval_length = F.col("count").cast("decimal(14,0)") * F.col("expected")
    size_offsets_df = (
        size_counts_df.join(sources_df, "group")
        .withColumn("expected", expected_copies)
        .withColumn(
            "size_start",
            offset + _exclusive_running_sum(interval_length, ["group"], "size"),
        )
        .select("group", "size", "source_size", "target", "expected", "size_start")
    )
    bucket_start = F.col("size_start") + _exclusive_running_sum(
        interval_length, ["group", "size"], "lane"
    )
    return bucket_counts_df.join(size_offsets_df, ["group", "size"]).withColumn(
        "cell_start", bucket_start
    )


def _exclusive_running_sum(
    value: Column, partition_cols: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(value).over(window)).cast(_POSITION_TYPE)
