"""Bottom-k fingerprints: the k smallest hashes of a text's word shingles.

A sketch is a sorted array of at most k hashes. Merging sketches gives the sketch of the union of
their shingles, and two sketches built with the same k estimate the overlap between their texts.
Estimates are exact with fewer than k shingles; otherwise the error is about 1 / sqrt(k).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm.frames import to_column, sanitize_text
from demandgrid.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    positions_within_runs,
    iter_chunks,
)
from demandgrid.llm.shingles import CHUNK_BYTES, SHINGLE_WORDS, shingle_sets
from demandgrid.operators.ranking import top_n_per_group
from demandgrid.session import distribute_library

SKETCH_SIZE = 128

# Enough bits to count the shingles of a whole corpus, and few enough to be exact in a double.
_HASH_BITS = 52


def _bottom_k_hashes(texts: pa.Array, k: int, width: int) -> pa.ListArray:
    offsets, hashes = shingle_sets(texts, width)
    sizes = np.minimum(np.diff(offsets), k)
    min_hashes = hashes[np.repeat(offsets[:-1], sizes) + positions_within_runs(sizes)]
    return to_list_array(
        lengths_to_offsets(sizes), (min_hashes >> (64 - _HASH_BITS)).astype(np.int64)
    )


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch over all shingles of a text, regardless of its length.

    A text with fewer than ``width`` words has one shingle, and a null or blank text has none. The
    sketch depends only on the ASCII-lowercased words, so identical texts get identical sketches
    regardless of other columns or rows.
    """
    distribute_library(SparkSession.active())

    @F.arrow_udf("array<long>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        chunks = [slice(0), *iter_chunks(texts, CHUNK_BYTES)]
        return pa.concat_arrays(
            [_bottom_k_hashes(texts[chunk], k, width) for chunk in chunks]
        )

    return bottom_k(sanitize_text(text))


def _sketch_or_empty(sketch_col: Column | str) -> Column:
    """Replace a null sketch with an empty one."""
    return F.coalesce(to_column(sketch_col), F.array())


def merge(left: Column | str, right: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(
        F.sort_array(F.array_union(_sketch_or_empty(left), _sketch_or_empty(right))),
        1,
        k,
    )


def merge_sketches(
    df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in ``sketch_col`` into one per group, such as a book or site.

    Hashes are deduplicated across many tasks. Spark then also applies the limit before the shuffle,
    so each task emits at most k hashes per group, regardless of group size. A null key forms its
    own group.
    """
    hashes_df = df.select(
        F.struct(*keys).alias("group"), F.explode_outer(sketch_col).alias("hash")
    )
    return (
        top_n_per_group(hashes_df.distinct(), ["group"], [F.asc_nulls_last("hash")], k)
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
        .select("group.*", F.col("hashes").alias(sketch_col))
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two sketched texts; return 1 if both sketches are empty."""
    union_sketch = merge(left, right, k)
    intersection = F.array_intersect(
        F.array_intersect(_sketch_or_empty(left), _sketch_or_empty(right)), union_sketch
    )
    return F.coalesce(
        F.try_divide(F.size(intersection), F.size(union_sketch)), F.lit(1.0)
    )


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; return 1 if ``query`` is empty.

    Only hashes within the range of the ``reference`` sketch can be looked up in it. If the query
    text is so much shorter that it has no hashes in that range, containment is unknown and the
    result is null.
    """
    query = _sketch_or_empty(query)
    reference = _sketch_or_empty(reference)
    max_hash = F.coalesce(F.get(reference, k - 1), F.lit(1 << _HASH_BITS))
    sample_size = F.size(F.filter(query, lambda value: value <= max_hash))
    containment = F.try_divide(F.size(F.array_intersect(query, reference)), sample_size)
    return F.when(F.size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(
    sketch_col: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash."""
    estimate = (
        (k - 1)
        * float(1 << _HASH_BITS)
        / (F.get(_sketch_or_empty(sketch_col), k - 1) + 1)
    )
    return F.coalesce(estimate, F.size(_sketch_or_empty(sketch_col)))


def serialize_sketch(sketch_col: Column | str) -> Column:
    """Serialize a sketch as comma-separated integers, for data stores without array support."""
    return F.array_join(_sketch_or_empty(sketch_col).cast("array<string>"), ",")


def deserialize_sketch(serialized_col: Column | str) -> Column:
    """Parse a sketch written by :func:`serialize_sketch`."""
    return F.array_remove(F.split(sanitize_text(serialized_col), ","), "").cast(
        "array<long>"
    )
