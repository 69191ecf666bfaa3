"""Top-N selection and row numbering without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.operators.skew import lookup_join
from demandgrid.sources.storage import materialize
from demandgrid.sources.tables import stage

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33

# Ordinals that differ only in this many low bits share a block, capping it at 16,384 rows.
_BLOCK_BITS = 14


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a one-based ``rank_no``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``rank_no``.

    Spark also applies the limit before the shuffle, so a task emits at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def _block_offset(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return each block's offset: the sum of ``_rows`` over the preceding blocks in its group."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_rows").over(window) - F.col("_rows")


def with_row_number(
    df: DataFrame, keys: Sequence[str], ordinal_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based row number per group, ordered by ``ordinal_col``.

    Ordinals must be integers that are unique within a group. Rows are numbered within blocks of
    adjacent ordinals and offset by the preceding blocks' row counts, so a group of any size is
    distributed across tasks.
    """
    block_keys = [*keys, "_block"]
    df = df.withColumn("_block", F.shiftright(ordinal_col, _BLOCK_BITS))
    sizes = df.groupBy(*block_keys).agg(F.count("*").alias("_rows"))
    offsets = materialize(
        sizes.select(*block_keys, _block_offset(keys, ["_block"]).alias("_start"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy(*block_keys).orderBy(ordinal_col)) - 1
    )
    numbered_df = lookup_join(df, offsets, block_keys, "inner").withColumn(
        output_col, F.col("_start") + local_index
    )
    return numbered_df.drop("_block", "_start")


def with_input_order_index(
    df: DataFrame, output_col: str, keys: Sequence[str] = (), pieces: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based index per group in input order, without shuffling the rows.

    ``pieces`` names the columns that order a group's chunks, such as file splits. A chunk's rows
    must be contiguous within a partition. The input order is staged first, so the index is stable
    across task retries.
    """
    block_keys = [*keys, *pieces, "_partition"]
    staged_df = stage(
        df.withColumn("_serial", F.monotonically_increasing_id()), "numbered"
    )
    staged_df = staged_df.withColumn("_partition", F.shiftright("_serial", _ROW_BITS))
    sizes = staged_df.groupBy(*block_keys).agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    offset = _block_offset(keys, [*pieces, "_partition"]) - F.col("_first")
    offsets = materialize(sizes.select(*block_keys, offset.alias("_shift")))
    row_index = F.col("_serial") + F.col("_shift")
    return lookup_join(staged_df, offsets, block_keys, "inner").select(
        *df.columns, row_index.alias(output_col)
    )
