"""Train/validation splits, cross-validation folds and sampling of labelled readings."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from demandgrid import settings
from demandgrid.functions.values import fingerprint, indicator, uniform
from demandgrid.operators.copies import deduplicate_by_key
from demandgrid.operators.quantiles import find_values_at_ranks
from demandgrid.operators.ranking import with_input_order_index
from demandgrid.operators.skew import lookup_join
from demandgrid.settings import SEED, TRAINING_DAY, VALIDATION_DAY

logger = logging.getLogger(__name__)

# In-memory size of a sampled row's fingerprint and count.
_SAMPLED_ROW_BYTES = 32


class Split(NamedTuple):
    """The training and validation sets, and the method used to split them."""

    training: DataFrame
    validation: DataFrame
    method: str

    def with_side(self) -> DataFrame:
        """Union both sets, with a leading ``side`` column that identifies each row's set."""
        training = self.training.select(F.lit("train").alias("side"), "*")
        return training.unionByName(
            self.validation.select(F.lit("validation").alias("side"), "*")
        )


def filter_training_day(readings: DataFrame) -> DataFrame:
    """Return the training-day readings, used to fit models and statistics."""
    return readings.filter(F.col("day_no") == TRAINING_DAY)


def filter_validation_day(readings: DataFrame) -> DataFrame:
    """Return the validation-day readings, used to evaluate models."""
    return readings.filter(F.col("day_no") == VALIDATION_DAY)


def split_on_fixed_days(readings: DataFrame) -> Split:
    """Split into the training day and the validation day, even if either is empty."""
    return Split(
        filter_training_day(readings), filter_validation_day(readings), "temporal"
    )


def split_by_id_hash(readings: DataFrame, seed: int = SEED) -> Split:
    """Hold out 20% of the IDs by hash, so duplicates stay in the same set."""
    is_validation = uniform(seed, "obs_id") < settings.VALIDATION_FRACTION
    return Split(
        readings.filter(~is_validation), readings.filter(is_validation), "random"
    )


def split_by_day(readings: DataFrame) -> Split:
    """Split by day, falling back to a random split if either day has no readings."""
    split = split_on_fixed_days(readings)
    if split.training.isEmpty() or split.validation.isEmpty():
        logger.warning(
            "Day %d or day %d has no readings; splitting at random",
            TRAINING_DAY,
            VALIDATION_DAY,
        )
        return split_by_id_hash(readings)
    return split


def with_folds(readings: DataFrame, folds: int) -> DataFrame:
    """Add a ``fold`` column that assigns contiguous folds in ``obs_id`` order.

    Any remainder adds one row to each of the first folds. To avoid a global sort, only the
    boundary IDs are computed and rows are compared against them. Duplicates of an ID that spans
    a fold boundary are numbered and assigned by position.
    """

    def fold_start_ranks(n_rows: Column) -> Column:
        fold_size = F.floor(n_rows / folds)
        remainder = n_rows % folds
        return F.array(
            *[
                fold_size * fold + F.least(F.lit(fold), remainder)
                for fold in range(1, folds)
            ]
        )

    [bounds] = find_values_at_ranks(readings.select("obs_id"), fold_start_ranks)
    fold_size, remainder = divmod(bounds[0].n_values if bounds else 0, folds)
    starts = [fold_size * fold + min(fold, remainder) for fold in range(1, folds)]
    bound_by_start = {
        start: bound for start in starts for bound in bounds if bound.holds(start)
    }
    spanning_ids = {
        bound.low: bound.below
        for start, bound in bound_by_start.items()
        if bound.below < start
    }

    obs_id = F.col("obs_id")
    fold = sum(
        (indicator(obs_id >= bound.low) for bound in bound_by_start.values()), F.lit(0)
    )
    assigned = readings.filter(~obs_id.isin(list(spanning_ids))).withColumn(
        "fold", fold
    )
    for spanning_id, first_rank in spanning_ids.items():
        duplicates = with_input_order_index(
            readings.filter(obs_id == spanning_id), "copy_no"
        )
        fold = sum(
            indicator(F.col("copy_no") >= start - first_rank) for start in starts
        )
        assigned = assigned.unionByName(
            duplicates.withColumn("fold", fold).drop("copy_no")
        )
    return assigned


def sample_fixed_size(readings: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Each row gets an exponentially distributed sort key, and the smallest keys are selected.
    Duplicates are indistinguishable, so their keys are generated together as order statistics:
    with ``c`` duplicates remaining, the gap to the next key is an exponential variate divided by
    ``c``. Only the ``size`` distinct rows with the smallest first keys can be selected, at most
    ``size`` times each, so no other keys are generated. For a given seed, the sample depends
    only on row content.

    All-numeric rows are shuffled with their counts. Wider rows are joined back after sampling.
    """
    key_cols = ["obs_id", "fingerprint"]
    fingerprinted = readings.withColumn("fingerprint", fingerprint(*readings.columns))
    is_narrow = all(
        isinstance(field.dataType, NumericType) for field in readings.schema
    )

    def exponential_gap(duplicate_index: Column) -> Column:
        return -F.log1p(-uniform(seed, *key_cols, duplicate_index)) / (
            F.col("count") - duplicate_index
        )

    duplicate_window = Window.partitionBy(*key_cols).orderBy("copy_no")
    sampled = (
        fingerprinted.groupBy(*(fingerprinted.columns if is_narrow else key_cols))
        .count()
        .orderBy(exponential_gap(F.lit(0).cast("long")), *key_cols)
        .limit(size)
        .withColumn(
            "copy_no",
            F.explode(F.sequence(F.lit(0), F.least("count", F.lit(size)) - 1)),
        )
        .withColumn(
            "due", F.sum(exponential_gap(F.col("copy_no"))).over(duplicate_window)
        )
        .orderBy("due", *key_cols)
        .limit(size)
    )
    if is_narrow:
        return sampled.select(*readings.columns)
    sampled = sampled.groupBy(*key_cols).agg(F.count("*").alias("times_drawn"))
    matched = lookup_join(
        fingerprinted, sampled, key_cols, "inner", table_bytes=size * _SAMPLED_ROW_BYTES
    )
    return (
        deduplicate_by_key(matched, *key_cols)
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), "times_drawn")))
        .select(*readings.columns)
    )


def sample_trial_split(split: Split) -> Split:
    """Downsample both sets to fixed sizes for a quick trial run of the training job."""
    return split._replace(
        training=sample_fixed_size(split.training, settings.TRIAL_TRAINING_ROWS),
        validation=sample_fixed_size(split.validation, settings.TRIAL_VALIDATION_ROWS),
    )
