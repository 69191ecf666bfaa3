"""Pairwise comparison within groups, split into tiles of bounded size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.operators.skew import lookup_join
from demandgrid.sources.storage import materialize

# Number of incidence matrix columns multiplied per batch.
_VALUES_PER_BATCH = 4096


def with_tiles(
    members: DataFrame,
    group_col: str,
    member_col: str,
    clique_col: str,
    weight: Column,
    block_weight: int,
) -> DataFrame:
    """Add each member's ``block`` within its group and the ``tiles`` (block pairs) it belongs to.

    Members with the same non-null ``clique_col`` value need not be compared. In a group that
    exceeds ``block_weight``, the highest-weight clique gets dedicated blocks, which are paired
    only with blocks outside it. This keeps the cost linear in that clique's size. A group that
    consists of a single clique produces no tiles and no output rows.
    """
    clique_weight = F.when(
        F.col(clique_col).isNotNull(), F.struct("weight", clique_col)
    )
    totals = (
        members.groupBy(group_col, clique_col)
        .agg(F.sum(weight).alias("weight"))
        .groupBy(group_col)
        .agg(F.sum("weight").alias("total"), F.max(clique_weight).alias("main"))
    )
    is_large = F.col("total") > block_weight
    main_weight = F.zeroifnull(F.when(is_large, F.col("main.weight")))
    layouts = totals.filter(F.col("total") > F.zeroifnull("main.weight")).select(
        group_col,
        F.when(is_large, F.col("main")[clique_col]).alias("main"),
        F.ceil((F.col("total") - main_weight) / block_weight).alias("outer"),
        F.ceil(main_weight / block_weight).alias("inner"),
    )

    in_main = F.col(clique_col) == F.col("main")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    member_hash = F.xxhash64(member_col)
    block = F.when(in_main, n_outer + F.pmod(member_hash, n_inner)).otherwise(
        F.pmod(member_hash, n_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_main, n_outer).otherwise(n_outer + n_inner) - 1
    )

    def encode_tile_id(other_block: Column) -> Column:
        return F.shiftleft(F.least("block", other_block), 32) + F.greatest(
            "block", other_block
        )

    return (
        lookup_join(members, materialize(layouts), [group_col], "inner")
        .withColumn("block", block)
        .select(
            *members.columns,
            "block",
            F.transform(paired_blocks, encode_tile_id).alias("tiles")
        )
    )


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a tile's two blocks and a boolean mask that selects each row pair exactly once."""
    left_id, right_id = divmod(tile["tile"][0].as_py(), 1 << 32)
    left, right = (
        tile.filter(pc.equal(tile["block"], block)) for block in (left_id, right_id)
    )
    pair_mask = np.ones((len(left), len(right)), bool)
    return left, right, np.triu(pair_mask, 1) if left_id == right_id else pair_mask


def intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets in ``left`` and ``right``."""
    values = [pc.list_flatten(sets) for sets in (left, right)]
    common = pa.array(np.intersect1d(*(side.unique().to_numpy() for side in values)))
    row_idx = [
        pc.list_parent_indices(sets.combine_chunks()).to_numpy()
        for sets in (left, right)
    ]
    col_idx = [pc.index_in(side, common).fill_null(-1).to_numpy() for side in values]

    def build_incidence(side: int, n_rows: int, start: int) -> np.ndarray:
        n_cols = min(_VALUES_PER_BATCH, len(common) - start)
        in_batch = (col_idx[side] >= start) & (col_idx[side] < start + n_cols)
        matrix = np.zeros((n_rows, n_cols), np.float32)
        matrix[row_idx[side][in_batch], col_idx[side][in_batch] - start] = 1
        return matrix

    counts = np.zeros((len(left), len(right)))
    for start in range(0, len(common), _VALUES_PER_BATCH):
        counts += (
            build_incidence(0, len(left), start)
            @ build_incidence(1, len(right), start).T
        )
    return counts.astype(np.int64)
