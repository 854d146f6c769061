"""Skew-tolerant operators that stay parallel when one key holds a large share of all rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import ColumnOrName
from tillstream.sources.workspace import materialize

# Salt buckets per group, and thus the maximum number of tasks that one group can span.
SALT_BUCKETS = 1024

# Maximum row count for broadcasting a lookup table with fixed-width columns.
BROADCAST_ROW_LIMIT = 1_000_000

# Maximum Bloom filter size in 64-bit words. With 20 million keys, the false positive rate is about 1%.
BLOOM_FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 5

# Lookup column that holds the number of rows with each join key.
ROW_COUNT = "n_rows"

# Maximum number of hot keys that a join salts and broadcasts. No other key can hold over 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000
ROWS_PER_SALT_BUCKET = 128
MAX_SALT_BUCKETS = 8192

# Maximum number of duplicates exploded from a single aggregated row.
COPIES_PER_CHUNK = 10_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Spark also applies the limit before the shuffle: one row per key and task."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    agg_func: Callable[[str], Column],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add each group's sum, minimum or maximum to its rows, without shuffling the group to a single task.

    Groups are salted by a hash of `salt_by`. Only the partial aggregates are combined, and the result is
    joined back on the salted key. `totals` maps output columns to the input columns of `agg_func`.
    Keys must not be null.
    """
    salted_keys = [*keys, "_salt"]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(SALT_BUCKETS)))
    group_totals = (
        salted.groupBy(salted_keys)
        .agg(*(agg_func(column).alias(name) for name, column in totals.items()))
        .withColumns(
            {name: agg_func(name).over(Window.partitionBy(*keys)) for name in totals}
        )
    )
    return salted.join(group_totals, salted_keys).drop("_salt")


def by_size(df: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Count a narrow, materialized DataFrame and hint a broadcast join if it is small, or else a sort-merge join."""
    return df.hint("broadcast" if df.count() <= broadcast_limit else "merge")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a narrow lookup table that has one row per key.

    The lookup is counted first. A small one is broadcast to avoid shuffling `df`. A large one uses `salted_join`,
    which requires counting the rows per key unless the lookup already has a `ROW_COUNT` column.
    """
    materialized = materialize(lookup)
    if materialized.count() <= broadcast_limit:
        return df.join(F.broadcast(materialized.drop(ROW_COUNT)), list(keys), how)
    if ROW_COUNT not in materialized.columns:
        materialized = materialize(
            materialized.join(
                df.groupBy(*keys).agg(F.count("*").alias(ROW_COUNT)), list(keys)
            )
        )
    # Exact duplicates differ only by partition ID. Salting on it is safe: a retried task has the same ID and rows.
    return salted_join(
        df, materialized, keys, [*df.columns, F.spark_partition_id()], how
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[ColumnOrName],
    how: str = "inner",
) -> DataFrame:
    """Join a materialized lookup table that has one row per key and a `ROW_COUNT` column, salting hot keys.

    Rows with a hot key are bucketed by a hash of `salt_by`, and the lookup row is replicated for each salt
    bucket. Infrequent keys have a single bucket, so they cost the same as in a plain join.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    hot_keys = (
        lookup.where(F.col(ROW_COUNT) > ROWS_PER_SALT_BUCKET)
        .groupBy(key_hash)
        .agg(F.ceil(F.sum(ROW_COUNT) / ROWS_PER_SALT_BUCKET).alias("_slices"))
        .orderBy(F.desc("_slices"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )
    n_buckets = F.least(F.coalesce("_slices", F.lit(1)), F.lit(MAX_SALT_BUCKETS))
    row_salt = F.pmod(F.xxhash64(*salt_by), n_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    left, right = (
        side.select("*", key_hash)
        .join(F.broadcast(hot_keys), "_key_hash", "left")
        .select(*side.columns, salt.alias("_slice"))
        for side, salt in ((df, row_salt), (lookup.drop(ROW_COUNT), all_salts))
    )
    return left.join(right, [*keys, "_slice"], how).drop("_slice")


def key_filter(
    keys_df: DataFrame, key: str, n_words: int = BLOOM_FILTER_WORDS
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that prefilters a large table, before a shuffle, to rows whose `key` may be in `keys_df`.

    Uses a Bloom filter: each key sets a few bits in one of `n_words` 64-bit words, and the nonzero words are
    broadcast. The broadcast therefore grows with the number of keys up to a fixed size, beyond which the false
    positive rate gradually rises. There are no false negatives.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(n_words))
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        _bitwise_or,
        (F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions),
    )
    bitmap = F.broadcast(
        materialize(
            keys_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return lambda df: df.join(bitmap, might_contain, "left_semi")


def anti_join_large(df: DataFrame, large_df: DataFrame, key: str) -> DataFrame:
    """Anti join a small DataFrame with a much larger one, most of which is only scanned and never shuffled."""
    small_df = materialize(df)
    return small_df.join(
        large_df.select(key).transform(key_filter(small_df, key)).distinct(),
        key,
        "left_anti",
    )


def share_most_keys(left: DataFrame, right: DataFrame, key: str) -> bool:
    """Estimate whether over half of all keys occur in both tables. Used to choose a plan; shuffles no input rows."""
    if 2 * left.count() <= right.count():
        return False
    combined = left.select(key, F.lit(True).alias("_own")).union(
        right.select(key, F.lit(False))
    )
    key_exprs = (
        F.when(F.col("_own"), F.col(key)),
        F.when(~F.col("_own"), F.col(key)),
        F.col(key),
    )
    left_count, right_count, union_count = combined.agg(
        *map(F.approx_count_distinct, key_exprs)
    ).first()
    return 2 * (left_count + right_count - union_count) > union_count


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus any false positives from `key_filter`.

    Only 8-byte hashes are shuffled, and few rows remain for downstream duplicate handling.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().where(F.col("count") > 1).select("_hash")
    )
    return hashed.transform(key_filter(duplicate_hashes, "_hash")).drop("_hash")


def except_all(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows of `df` not in `other`, preserving duplicates: `exceptAll` for heavily duplicated data.

    Spark's built-in operator replicates all copies of a row at once in a single task.
    """
    columns = df.columns
    signed = df.withColumn("_copies", F.lit(1)).union(other.select(*columns, F.lit(-1)))
    net_counts = (
        signed.groupBy(columns)
        .agg(F.sum("_copies").alias("_copies"))
        .where(F.col("_copies") > 0)
    )
    chunks = net_counts.withColumn(
        "_left", F.explode(F.sequence("_copies", F.lit(1), F.lit(-COPIES_PER_CHUNK)))
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_size = F.least("_left", F.lit(COPIES_PER_CHUNK))
    return (
        chunks.repartition(n_partitions, *columns, "_left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(columns)
    )


def _bitwise_or(these: Column, those: Column) -> Column:
    return these.bitwiseOR(those)
