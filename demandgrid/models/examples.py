"""Convert labelled readings into training examples.

Examples have ``obs_id``, ``demand``, the features as doubles and, for cross-validation, a ``fold``.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.operators.copies import number_duplicates
from demandgrid.operators.features import FeatureStatistics, build_model_inputs
from demandgrid.operators.skew import can_broadcast, is_hot

# Below the minimum, task startup dominates; above the maximum, a task overloads its worker.
_FEWEST_TASK_ROWS = 30_000
_MOST_TASK_ROWS = 1_000_000

# An id with more rows than this skews its partition. Only hot keys found by sampling are counted.
_MOST_COPIES_TOGETHER = 8_000


class NoTrainingRows(ValueError):
    """Raised when the training set is empty."""


def to_examples(
    statistics: FeatureStatistics, readings: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Convert labelled readings to examples, repartitioning by id if ``n_partitions`` is set."""
    repartition_by_id = (
        (lambda df: df.repartition(n_partitions, "obs_id")) if n_partitions else None
    )
    features = statistics.transform(readings, repartition_by_id)
    passthrough_cols = [
        name for name in ("obs_id", "fold", "demand") if name in readings.columns
    ]
    return features.select(*passthrough_cols, *build_model_inputs(features))


def _plan_partitions(readings: DataFrame) -> tuple[int, bool]:
    """Return the target partition count and whether partitioning by id would be skewed."""
    hot_key = F.when(
        is_hot(readings, ["obs_id"], _MOST_COPIES_TOGETHER // 2), F.col("obs_id")
    )
    counts = dict(readings.groupBy(hot_key).count().collect())
    n_rows = sum(counts.values())
    n_cores = readings.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        2,
        min(n_cores, math.ceil(n_rows / _FEWEST_TASK_ROWS)),
        n_rows // _MOST_TASK_ROWS,
    )
    hot_key_counts = (n for obs_id, n in counts.items() if obs_id is not None)
    return n_partitions, max(hot_key_counts, default=0) > _MOST_COPIES_TOGETHER


def repartition_evenly(readings: DataFrame) -> DataFrame:
    """Repartition the readings about evenly by content, regardless of the input file layout.

    Rows are hash-partitioned by id. If a hot key would skew its partition, duplicate rows are
    counted and spread across partitions in chunks instead.
    """
    n_partitions, is_skewed = _plan_partitions(readings)
    if is_skewed:
        return number_duplicates(readings, n_partitions).drop("copy_no")
    return readings.repartition(n_partitions, "obs_id")


def _to_partitioned_examples(
    statistics: FeatureStatistics, readings: DataFrame
) -> DataFrame:
    if can_broadcast(readings.sparkSession, statistics.location_bytes):
        return to_examples(statistics, repartition_evenly(readings))
    # A shuffle join with the locations would undo any earlier repartitioning. The join leaves ids
    # unchanged, so the partitioning can be planned without it.
    n_partitions, is_skewed = _plan_partitions(readings)
    if is_skewed:
        return number_duplicates(to_examples(statistics, readings), n_partitions).drop(
            "copy_no"
        )
    return to_examples(statistics, readings, n_partitions)


@contextmanager
def cached_examples(
    statistics: FeatureStatistics, readings: DataFrame
) -> Iterator[DataFrame]:
    """Yield examples cached for iterative training, sorted so that sampling is reproducible."""
    examples = _to_partitioned_examples(statistics, readings)
    examples = examples.sortWithinPartitions(*examples.columns).persist()
    try:
        examples.count()
        yield examples
    finally:
        examples.unpersist()


def exclude_fold(examples: DataFrame, held_out: int | None) -> DataFrame:
    """Filter out the held-out fold, if there is one."""
    return examples if held_out is None else examples.filter(F.col("fold") != held_out)


def to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a matrix with one row per input column."""
    return np.stack([column.to_numpy() for column in columns])
