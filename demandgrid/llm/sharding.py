"""Split a corpus into shards of near-equal byte size using histogram sort."""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.llm.frames import (
    nest_input,
    search_sorted,
    unnest_input,
    to_sortable_bytes,
)
from demandgrid.sources.storage import OwnFolder, materialize
from demandgrid.sources.tables import create_local_dataframe, write_table

# A sort key packs three integers: the order value, the row hash and an optional serial tiebreaker.
_KEY_BYTES, _SERIAL_BYTES = 24, 8
_MAX_KEY = 256**_KEY_BYTES - 1

# Each scan divides the key range around an unresolved splitter into this many buckets.
_NUM_PROBES = 32

# Partitions within a shard only add parallelism, so their byte sizes get a looser tolerance.
_PART_TOLERANCE = Fraction(1, 5)


class _Boundary(NamedTuple):
    """A key boundary with the exact byte and row counts below it."""

    key: int
    bytes_below: int
    rows_below: int


def _bucket_index(boundaries: Iterable[int]) -> Column:
    keys = [min(key, _MAX_KEY).to_bytes(_KEY_BYTES) for key in boundaries]
    return search_sorted(F.col("key"), keys)


def _histogram(
    keys_df: DataFrame, probes: Iterable[int]
) -> list[tuple[_Boundary, _Boundary]]:
    """Return tight lower and upper boundaries for each non-empty bucket between adjacent probes."""
    bucket_stats = (
        keys_df.groupBy(_bucket_index(sorted(probes)).alias("rank"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
        .collect()
    )
    ranges, upper = [], _Boundary(0, 0, 0)
    for _, min_key, max_key, n_bytes, n_rows in sorted(bucket_stats):
        lower = upper._replace(key=int.from_bytes(min_key))
        key = int.from_bytes(max_key) + 1
        upper = _Boundary(key, lower.bytes_below + n_bytes, lower.rows_below + n_rows)
        ranges.append((lower, upper))
    return ranges


def _find_splitters(
    keys_df: DataFrame, tolerances: Sequence[Fraction], n_initial_probes: int
) -> tuple[list[_Boundary], dict[int, int]]:
    """Find splitters at equal byte intervals, within ``tolerances`` (fractions of total bytes).

    Also return a mapping from splitter index to the duplicate key that prevents a closer split.
    """
    splitters: dict[int, _Boundary] = {}
    tied_keys: dict[int, int] = {}
    probes = {_MAX_KEY * i // n_initial_probes for i in range(n_initial_probes)}
    while len(splitters) < len(tolerances):
        ranges = _histogram(keys_df, probes) or [
            (_Boundary(0, 0, 0), _Boundary(0, 0, 0))
        ]
        offsets = [lower.bytes_below for lower, _ in ranges]
        total_bytes = ranges[-1][1].bytes_below
        probes = set()
        for i in set(range(len(tolerances))) - set(splitters):
            target = Fraction(total_bytes * (i + 1), len(tolerances) + 1)
            lower, upper = ranges[bisect_right(offsets, target) - 1]
            error, nearest = min(
                (abs(bound.bytes_below - target), bound) for bound in (lower, upper)
            )
            span = upper.key - lower.key
            if error <= tolerances[i] * total_bytes:
                splitters[i] = nearest
            elif span == 1:
                splitters[i] = nearest
                n_rows = upper.rows_below - lower.rows_below
                if 2 * error * n_rows > upper.bytes_below - lower.bytes_below:
                    tied_keys[i] = lower.key
            else:
                probes |= {
                    lower.key + span * step // _NUM_PROBES
                    for step in range(_NUM_PROBES + 1)
                }
    return [splitters[i] for i in range(len(tolerances))], tied_keys


def _split_key_ranges(
    df: DataFrame, tolerances: Sequence[Fraction], n_initial_probes: int
) -> tuple[DataFrame, list[_Boundary]]:
    """Return the rows and splitters, adding serial tiebreakers where duplicate keys must be split.

    The rekeyed rows are materialized so that task retries see the same serial numbers. Ties are
    split with zero tolerance so that partition sizes do not depend on how rows were numbered.
    """
    temp_dir = OwnFolder.shared(df.sparkSession, "keys")
    keys_df = write_table(df.select("key", "size"), temp_dir.path, "keys")
    splitters, tied_keys = _find_splitters(keys_df, tolerances, n_initial_probes)
    if tied_keys:
        is_tied = F.col("key").isin(
            [key.to_bytes(_KEY_BYTES) for key in set(tied_keys.values())]
        )
        serial = to_sortable_bytes(F.monotonically_increasing_id())
        key = F.concat(F.substring("key", 1, _KEY_BYTES - _SERIAL_BYTES), serial)
        rekeyed_df = materialize(df.filter(is_tied).withColumn("key", key))
        df = df.filter(~is_tied).union(rekeyed_df)
        keys_df = keys_df.filter(~is_tied).union(rekeyed_df.select("key", "size"))
        tolerances = [
            Fraction(0) if i in tied_keys else tol for i, tol in enumerate(tolerances)
        ]
        splitters, _ = _find_splitters(keys_df, tolerances, n_initial_probes)
    temp_dir.discard()
    return df, [_Boundary(0, 0, 0), *splitters]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    row_overhead: int = 16,
    order: Column | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sort rows into shards of near-equal byte size, adding ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length (0 for null) plus ``row_overhead``, and ``slot`` is the
    zero-based row index within a shard. All three overwrite existing columns of the same name.
    Rows are sorted by the integer ``order`` (0 for null; a hash of the text by default), then by a
    hash of id and text. This keeps duplicate texts adjacent while still allowing a large group of
    them to be split for balance.

    A table of keys and sizes is scanned repeatedly to count the exact bytes below candidate
    boundaries, until each is within ``tolerance`` (a fraction of the shard size) of its target, or
    as close as whole rows allow. The full rows are then shuffled once. Each shard is spread over
    enough tasks to fill ``spark.sql.shuffle.partitions``, which does not affect the result.

    Ids may be null. Rows with the same id and text get adjacent slots in arbitrary order and can
    be split across a shard boundary like any other rows. Small or empty inputs leave shards empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = docs.sparkSession
    order = F.xxhash64(text) if order is None else F.zeroifnull(order)
    row_hash = F.xxhash64(F.xxhash64(text), doc_id)
    keyed_df = nest_input(
        docs,
        key=F.concat(
            to_sortable_bytes(order),
            to_sortable_bytes(row_hash),
            F.lit(bytes(_SERIAL_BYTES)),
        ),
        size=F.zeroifnull(F.octet_length(text)).cast("long") + row_overhead,
    )

    parts_per_shard = -(
        -int(spark.conf.get("spark.sql.shuffle.partitions")) // n_shards
    )
    tolerances = [
        (
            _PART_TOLERANCE / parts_per_shard
            if i % parts_per_shard
            else Fraction(tolerance)
        )
        / n_shards
        for i in range(1, n_shards * parts_per_shard)
    ]
    keyed_df, boundaries = _split_key_ranges(
        keyed_df, tolerances, n_shards * _NUM_PROBES
    )

    shard_starts = sorted(boundaries[::parts_per_shard])
    part_starts = sorted(boundaries)
    layout = []
    for part, start in enumerate(part_starts):
        shard = bisect_right(shard_starts, start) - 1
        layout.append((part, shard, start.rows_below - shard_starts[shard].rows_below))
    layout = create_local_dataframe(
        spark, layout, "part int, shard int, first_slot long"
    )
    sharded_df = (
        keyed_df.withColumn(
            "part", _bucket_index(start.key for start in part_starts[1:])
        )
        .repartitionById(len(part_starts), "part")
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("part").orderBy("key"))
        )
        .join(F.broadcast(layout), "part", "left")
    )
    slot = F.col("first_slot") + F.col("place") - 1
    return unnest_input(sharded_df, size=F.col("size"), shard=F.col("shard"), slot=slot)


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, **options
) -> DataFrame:
    """Write the result of :func:`assign_shards` to ``output_dir/shards/shard=N`` in slot order."""
    sharded_df = assign_shards(docs, n_shards, **options).sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(sharded_df, output_dir, "shards", partition_by=["shard"])
