"""State tables with atomic commits, so an interrupted job never leaves a partial update.

Each commit is written to a new numbered directory and becomes visible once its marker file exists.
Only one writer per path is supported at a time.
"""

import math
import posixpath
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandgrid.operators.copies import deduplicate_by_key
from demandgrid.operators.skew import can_broadcast, estimate_row_bytes
from demandgrid.sources import storage
from demandgrid.sources.tables import create_local_dataframe

_MARKER = "_COMMITTED"
_MARKED_FOLDER = re.compile(rf"(.*/commit=(\d+)(?:-from(\d+))?-\w+)/{_MARKER}")

# Retain recent versions so a reader that opened the table just before a commit can finish.
_VERSIONS_KEPT = 3

# Number of similarly sized commits that are compacted into one.
_COMPACT_AT = 8

# Ids increase over time, so a batch spans few id ranges. Ranges are assigned to shards round-robin.
_STRETCH_BITS = 20
_SHARDS = 16_384

Transform = Callable[[DataFrame], DataFrame]


def shard_for_id(id_column: str, range_bits: int = _STRETCH_BITS) -> Column:
    """Return the shard for an id. Ids in the same contiguous range share a shard."""
    return F.pmod(F.shiftright(id_column, range_bits), F.lit(_SHARDS))


class Commit(NamedTuple):
    """A committed directory covering commit numbers ``first`` to ``last``, inclusive."""

    first: int
    last: int
    folder: str


class Commits:
    """A log of numbered commit directories under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def live(self) -> list[Commit]:
        """Return the completed commits, oldest first, excluding superseded ones."""
        markers = storage.glob_paths(self.spark, self.path, f"commit=*/{_MARKER}")
        parsed = [_MARKED_FOLDER.fullmatch(marker).groups() for marker in markers]
        commits = [
            Commit(int(first or last), int(last), folder)
            for folder, last, first in parsed
        ]
        live_commits: list[Commit] = []
        for commit in sorted(commits, key=lambda commit: (commit.first, -commit.last)):
            if not live_commits or commit.first > live_commits[-1].last:
                live_commits.append(commit)
        return live_commits

    def latest(self) -> str | None:
        """Return the directory of the latest commit, or None if there are no commits."""
        live_commits = self.live()
        return live_commits[-1].folder if live_commits else None

    def add(
        self,
        write_fn: Callable[[str], None],
        version: int | None = None,
        first_version: int | None = None,
    ) -> storage.OwnFolder:
        """Write a new directory with ``write_fn`` and mark it as committed.

        ``version`` defaults to the next commit number. If ``first_version`` is given, the new
        commit supersedes those from ``first_version`` to ``version``.
        """
        if version is None:
            version = max((commit.last for commit in self.live()), default=-1) + 1
        name = f"commit={version:09d}" + (
            "" if first_version is None else f"-from{first_version}"
        )
        folder = storage.OwnFolder(self.spark, self.path, name)
        write_fn(folder.path)
        storage.write_bytes(self.spark, storage.join(folder.path, _MARKER), b"")
        return folder


class _CommittedTable:
    """A Parquet table stored in commit directories, optionally partitioned by one column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._commits = Commits(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._written: list[storage.OwnFolder] = []

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._commits.path
        )
        return reader.parquet(*folders).select(*self._schema.names)

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder, partitionBy=self._partition_by)

    def _commit(
        self, rows: DataFrame, version: int | None, first_version: int | None = None
    ) -> str:
        rows = rows.select(*self._schema.names)
        folder = self._commits.add(
            lambda path: self._write(rows, path), version, first_version
        )
        self._written.append(folder)
        return folder.path

    def _discard(
        self, candidates: Sequence[storage.OwnFolder], active_paths: Sequence[str]
    ) -> None:
        """Delete candidates that contain no active path. This instance must have written them."""
        active_names = {part for path in active_paths for part in path.split("/")}
        for folder in list(candidates):
            if posixpath.basename(folder.path) not in active_names:
                self._written.remove(folder)
                folder.discard()


class SnapshotTable(_CommittedTable):
    """A table where each commit replaces the previous one. Suited to state with one row per key.

    If the table is partitioned, a commit overwrites only the partitions for which it has rows.
    """

    def _current_folders(self) -> list[str]:
        commit_dirs = [commit.folder for commit in self._commits.live()]
        if self._partition_by is None:
            return commit_dirs[-1:]
        latest_by_partition = {
            posixpath.basename(partition): partition
            for folder in commit_dirs
            for partition in storage.glob_paths(
                self._spark, folder, f"{self._partition_by}=*"
            )
        }
        return list(latest_by_partition.values())

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty before the first commit."""
        return self._scan(self._current_folders())

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit ``rows`` and delete expired commits written by this instance."""
        self._commit(rows, version)
        if expired := self._written[:-_VERSIONS_KEPT]:
            self._discard(expired, self._current_folders())


def _compaction_tier(commit: Commit) -> int:
    return int(math.log(commit.last - commit.first + 1.5, _COMPACT_AT))


class AppendTable(_CommittedTable):
    """A table read as the union of its commits, so each batch writes only its own rows.

    Size-tiered compaction keeps both the commit count and write amplification logarithmic in the
    number of batches. For state with one row per key, ``merge`` combines the rows that share a
    key; it is applied on write, compaction and read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
        merge: Transform = lambda rows: rows,
    ):
        super().__init__(spark, path, schema, partition_by)
        self._merge = merge

    def read(self) -> DataFrame:
        """Return the merged rows of all live commits."""
        return self._merge(
            self._scan([commit.folder for commit in self._commits.live()])
        )

    def _compact(self, commits: list[Commit]) -> None:
        """Compact commits. Superseded ones remain until the next compaction for active readers."""
        cleanup_candidates = list(self._written)
        while len(commits) >= _COMPACT_AT and _compaction_tier(
            commits[-_COMPACT_AT]
        ) <= _compaction_tier(commits[-1]):
            self._discard(cleanup_candidates, [commit.folder for commit in commits])
            cleanup_candidates, to_compact = [], commits[-_COMPACT_AT:]
            merged_df = self._merge(
                self._scan([commit.folder for commit in to_compact])
            )
            self._commit(merged_df, to_compact[-1].last, to_compact[0].first)
            commits = self._commits.live()

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` and read them back. Skip the write if the latest batch is replayed."""
        commits = self._commits.live()
        if commits and batch_id is not None and batch_id <= commits[-1].last:
            if commits[-1][:2] != (batch_id, batch_id):
                raise ValueError(
                    f"{self._commits.path} is ahead of the stream's checkpoint"
                )
            return self._scan([commits[-1].folder])
        self._compact(commits)
        return self._scan([self._commit(self._merge(rows), batch_id)])


def sum_by_key(key: str) -> Transform:
    """Return a ``merge`` function that groups by ``key`` and sums all other columns."""
    return lambda rows: rows.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name != key]
    )


class ShardedHistoryTable(AppendTable):
    """A deduplicated table, sharded by the first of its ``keys``, which is an increasing id."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self._keys = list(keys)
        self._levels = [*filter(None, [partition_by]), "shard"]

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Rebalancing keeps each task from writing a small file into every shard.
        rows = rows.withColumn("shard", shard_for_id(self._keys[0])).hint(
            "rebalance", *self._levels
        )
        rows.write.parquet(folder, partitionBy=self._levels)

    def near(self, batch_df: DataFrame, before: float = math.inf) -> DataFrame:
        """Return rows whose id may appear in ``batch_df``, from commits numbered below ``before``.

        The scan is pruned to the shards of those ids, so a late row adds one shard rather than all
        later ones. If the ids are small enough to broadcast, a semi join drops non-matching rows.
        """
        commits = [commit for commit in self._commits.live() if commit.last < before]
        if not commits:
            return self._scan([])
        id_column = self._keys[0]
        ids_df = batch_df.select(self._keys[0])
        shards, min_id, max_id, n_bytes = ids_df.agg(
            F.collect_set(shard_for_id(id_column)),
            F.min(id_column),
            F.max(id_column),
            F.sum(estimate_row_bytes(ids_df)),
        ).first()
        if not shards:
            return self._scan([])
        pattern = "=*/".join(self._levels) + "={" + ",".join(map(str, shards)) + "}"
        paths_per_commit = (
            storage.glob_paths(self._spark, commit.folder, pattern)
            for commit in commits
        )
        candidates_df = self._scan(
            [path for shard_paths in paths_per_commit for path in shard_paths]
        )
        candidates_df = candidates_df.filter(F.col(id_column).between(min_id, max_id))
        if can_broadcast(self._spark, n_bytes):
            return candidates_df.join(F.broadcast(ids_df), id_column, "left_semi")
        return candidates_df

    def append_unseen(
        self,
        batch_df: DataFrame,
        batch_id: int | None = None,
        enrich: Transform = lambda rows: rows,
    ) -> DataFrame:
        """Append and return one row per new key. A replayed batch returns the rows it first added.

        Rows that share a key are treated as duplicates. ``enrich`` adds columns to new rows only.
        """
        deduplicated_df = deduplicate_by_key(batch_df, *self._keys).persist()
        try:
            existing_keys_df = self.near(deduplicated_df).select(*self._keys)
            return self.append(
                enrich(deduplicated_df.join(existing_keys_df, self._keys, "left_anti")),
                batch_id,
            )
        finally:
            deduplicated_df.unpersist()
