"""Jobs that prepare readings for modelling: splits, imputation, encodings and features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators import history, imputation, splits
from demandgrid.operators.encoding import encode_out_of_fold, fit_target_encoding
from demandgrid.operators.features import (
    FeatureStatistics,
    align_features,
    fit_features,
    median_temperature,
)
from demandgrid.schema import FEATURE_COLUMNS
from demandgrid.sources.storage import join, new_work_dir
from demandgrid.sources.tables import read_table, write_table

_FOLDS = 3


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.filter_training_day(read_table(spark, data_dir, "observations"))


def _fit_and_save_statistics(
    spark: SparkSession, data_dir: str, output_dir: str
) -> FeatureStatistics:
    """Fit feature statistics on the training day, save them and return the reloaded copy."""
    path = join(output_dir, "feature_statistics")
    fit_features(_read_training_rows(spark, data_dir)).save(path)
    return FeatureStatistics.load(spark, path)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings into train and validation sets by day, or randomly if either day is missing."""
    split = splits.split_by_day(read_table(spark, data_dir, "observations"))
    method = F.lit(split.method).alias("split_method")
    return split.with_side().select("obs_id", "day_no", "side", method)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/validation split of the readings across all days."""
    split = splits.split_by_id_hash(read_table(spark, data_dir, "observations"))
    return split.with_side().select("obs_id", "day_no", "side")


def fast_mode_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10,000 training and 2,000 validation readings for a fast-mode run."""
    split = splits.split_on_fixed_days(read_table(spark, data_dir, "observations"))
    return splits.sample_trial_split(split).with_side()


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to three contiguous, equal-sized cross-validation folds."""
    return splits.with_folds(
        _read_training_rows(spark, data_dir).select("obs_id"), _FOLDS
    )


def imputation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training day's median temperature, road type and weather modes, and mean demand."""
    return imputation.compute_imputation_stats(_read_training_rows(spark, data_dir))


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the scoring table using the same rules as the model."""
    fill_temperature = median_temperature(_read_training_rows(spark, data_dir))
    return imputation.impute_missing_values(
        read_table(spark, data_dir, "scoring_rows"), fill_temperature
    )


def target_encoding_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a smoothed geohash target encoding on the training day and write it with the global mean."""
    encoding = fit_target_encoding(_read_training_rows(spark, data_dir))
    return write_table(
        encoding, output_dir or new_work_dir(spark, "encoding"), "location_encoding"
    )


def out_of_fold_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each training row's geohash using only labels from the other folds."""
    training = _read_training_rows(spark, data_dir).select(
        "obs_id", "geohash", "demand"
    )
    return encode_out_of_fold(splits.with_folds(training, _FOLDS)).drop("demand")


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training day's feature statistics and the 20 features for every reading."""
    output_dir = output_dir or new_work_dir(spark, "features")
    statistics = _fit_and_save_statistics(spark, data_dir, output_dir)
    features = statistics.transform(read_table(spark, data_dir, "observations"))
    return write_table(
        features.select("obs_id", *FEATURE_COLUMNS, "demand"), output_dir, "features"
    )


def scoring_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the 20 features for every unlabelled row using the saved training statistics."""
    statistics = _fit_and_save_statistics(
        spark, data_dir, output_dir or new_work_dir(spark, "features")
    )
    features = statistics.transform(read_table(spark, data_dir, "scoring_rows"))
    return features.select(
        "row_id", *align_features(features, statistics.feature_names)
    )


def demand_history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lagged cell and neighbour demand features for all labelled and unlabelled readings."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("observations", "scoring_rows")
    }
    features = history.history_features(tables["observations"], tables)
    return write_table(
        features, output_dir or new_work_dir(spark, "features"), "history_features"
    )
