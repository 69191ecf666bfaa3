"""Operators for exact duplicate rows and multiple versions of the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key, assuming rows that share a key are identical.

    Partial aggregation removes duplicates before the shuffle. ``dropDuplicates(keys)`` is avoided
    because Spark 4.1 fails on plans where it is followed by ``exceptAll``.
    """
    agg_exprs = [F.first(name).alias(name) for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
        if agg_exprs
        else df.distinct()
    )


def number_duplicates(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Add a ``copy_no`` to distinguish identical rows and distribute them across partitions.

    Identical rows are counted, then expanded again in about sqrt(count) salt buckets. A row with
    a trillion duplicates therefore expands to at most a million rows at a time in any task.
    """
    num_buckets = F.floor(F.sqrt("count"))
    repartition_args = [
        *([num_partitions] if num_partitions else []),
        *df.columns,
        "portion",
    ]
    copy_no = F.explode(F.sequence("portion", F.col("count") - 1, num_buckets))
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("portion", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .repartition(*repartition_args)
        .select(*df.columns, copy_no.alias("copy_no"))
    )


def newest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_cols``.

    Taking the maximum is order-independent and idempotent, so a merge is always safe to retry.
    """
    value_cols = [name for name in df.columns if name not in (key, *order_cols)]
    latest_record = F.max(F.struct(*order_cols, *value_cols)).alias("newest")
    return df.groupBy(key).agg(latest_record).select(key, "newest.*")
