"""Streaming sources: landing directories and backfills from stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandgrid.sources import storage
from demandgrid.sources.commits import Commits
from demandgrid.sources.tables import read_table, resolve_table_path

_BACKFILL_BATCHES = 3

# By default, Spark ignores files that are more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``landing_dir``."""
    storage.require_path(spark, landing_dir, "Landing folder")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(str(landing_dir))


def stream_file_paths(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of each file that arrives in ``landing_dir``, without opening it."""
    storage.require_path(spark, landing_dir, "Landing folder")
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE)
        .load(str(landing_dir))
        .select("path")
    )


def backfill_rows(
    df: DataFrame, staging_dir: str, n_batches: int = _BACKFILL_BATCHES
) -> DataFrame:
    """Replay ``df`` as a stream of micro-batches by writing it to Parquet in ``staging_dir``.

    The files are written only once, so a restarted backfill resumes from the same files.
    """
    spark = df.sparkSession
    commit_log = Commits(spark, staging_dir)
    if commit_log.latest() is None:
        writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches))
        commit_log.add(writer.parquet)
    commit_dir = commit_log.latest()
    n_files = len(spark.read.schema(df.schema).parquet(commit_dir).inputFiles())
    return read_parquet_stream(
        spark, commit_dir, df.schema, max(1, n_files // n_batches)
    )


def backfill_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    n_batches: int = _BACKFILL_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream to backfill a streaming job's state.

    A table with at least ``n_batches`` files is streamed in place. Otherwise it is first split
    into smaller files under ``work_dir``.
    """
    table_df = read_table(spark, data_dir, name)
    if files_per_batch := len(table_df.inputFiles()) // n_batches:
        path = resolve_table_path(spark, data_dir, name)
        return read_parquet_stream(spark, path, table_df.schema, files_per_batch)
    return backfill_rows(table_df, storage.join(work_dir, "backfill", name), n_batches)
