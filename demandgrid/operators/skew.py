"""Skew-tolerant joins and partitioning for data in which one key has a large share of the rows."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from demandgrid.settings import SEED

# Approximate row count at which a key is considered hot. Hot keys are detected from a small
# sample, which only affects partitioning, never the result.
_HOT_ROWS = 100_000
_PROBE_SHARE = 0.001

# Only the hottest keys are salted; adaptive query execution (AQE) handles any remaining skew.
_MOST_HOT_KEYS = 1_000

# Higher than Spark's default, because sizes are computed from the data, not from plan estimates.
_DEFAULT_BROADCAST_LIMIT = "64m"

# Caps the per-task build side of a shuffle hash join, because the hash table cannot spill.
_MOST_HASHED_BYTES = 2**25

_WORD_BYTES = 8


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of a row of numeric, string, binary and numeric array columns."""
    row_bytes = F.lit(_WORD_BYTES * (len(rows.columns) + 1)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += _WORD_BYTES * F.zeroifnull(F.array_size(field.name))
    return row_bytes


def estimate_table_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame, returning 0 if it is empty."""
    return rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Whether a table of that size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", _DEFAULT_BROADCAST_LIMIT
    )
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return n_bytes <= int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def is_hot(rows: DataFrame, keys: Sequence[str], min_rows: int | None = None) -> Column:
    """Build a predicate on the key columns that matches the most frequent keys in ``rows``."""
    key_hash = F.xxhash64(*keys)
    min_sample_count = _HOT_ROWS * _PROBE_SHARE
    hot_keys = (
        rows.select(key_hash.alias("key_hash"))
        .sample(min(min_sample_count / (min_rows or _HOT_ROWS), 1.0), SEED)
        .groupBy("key_hash")
        .count()
        .filter(F.col("count") >= min_sample_count)
        .orderBy(F.desc("count"), "key_hash")
        .take(_MOST_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys])


def salt(hot: Column, ways: int) -> Column:
    """Return a salt that spreads hot-key rows over ``ways`` tasks and is 0 for other rows.

    The salt depends on the input partition ID rather than row order, so a retried task sends
    each row to the same shuffle partition as the failed attempt.
    """
    return F.when(hot, F.spark_partition_id() % ways).otherwise(0)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
    hot: Column | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise, a shuffle join is used and
    the hot keys of ``rows`` are salted. Unless ``table_bytes`` is given, estimating the size
    scans the lookup table a second time, so it should be materialized. If ``rows`` is expensive
    to scan, compute ``hot`` with :func:`is_hot` on a narrow table of its keys. ``hashed`` avoids
    the sort by using a shuffle hash join, provided the per-task build side is small enough.
    """
    spark = rows.sparkSession
    if table_bytes is None:
        table_bytes = estimate_table_bytes(lookup_df)
    if can_broadcast(spark, table_bytes):
        return rows.join(F.broadcast(lookup_df), list(keys), how)

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if hot is None:
        hot = is_hot(rows, keys)
    # Hashes depend on the data type, so align key types for both sides to agree on the hot keys.
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    exploded_salt = F.explode(
        F.sequence(F.lit(0), F.when(hot, n_partitions - 1).otherwise(0))
    )
    # AQE may coalesce partitions down to about one per core.
    min_tasks = min(n_partitions, spark.sparkContext.defaultParallelism)
    fits_in_memory = table_bytes <= _MOST_HASHED_BYTES * min_tasks
    join_hint = "shuffle_hash" if hashed and fits_in_memory else "merge"
    return (
        rows.withColumn("_salt", salt(hot, n_partitions))
        .join(
            lookup_df.withColumn("_salt", exploded_salt).hint(join_hint),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )
