"""Jobs that use a saved model package.

``package`` is the path of a package saved by the training job. If it is omitted, the job first
trains and saves a starter package: one configuration from the small hyperparameter grid, fitted
on the full training day.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import geohash
from demandgrid.functions.demand import band
from demandgrid.models import explain, grids, planning, scoring
from demandgrid.models.examples import NoTrainingRows
from demandgrid.models.package import ModelPackage
from demandgrid.models.training import (
    fit_package,
    package_path,
    train,
    evaluate_package,
)
from demandgrid.operators import scenarios
from demandgrid.operators.grid import with_centroid_or_default
from demandgrid.operators.imputation import compute_imputation_stats
from demandgrid.operators.rhythms import rank_cells_by_demand
from demandgrid.operators.splits import (
    filter_training_day,
    split_on_fixed_days,
    filter_validation_day,
)
from demandgrid.plans.ingest import ingest_labelled_csv, ingest_scoring_csv
from demandgrid.session import run_concurrently
from demandgrid.settings import VALIDATION_DAY
from demandgrid.sources.storage import join, new_work_dir
from demandgrid.sources.tables import read_table, write_table

STARTER_SETTING = grids.DEFAULT_CONFIGS[grids.LINEAR]

# Absolute tolerance within which two forecasts are considered equal.
_SAME_FORECAST = 1e-12


def _save_starter_package(spark: SparkSession, data_dir: str) -> str:
    path = package_path(new_work_dir(spark, "starter"))
    training = filter_training_day(read_table(spark, data_dir, "observations"))
    fit_package(training, STARTER_SETTING).save(path)
    return path


def try_save_starter_package(spark: SparkSession, data_dir: str) -> str | None:
    """Save a new starter package and return its path, or None if there is no training data."""
    try:
        return _save_starter_package(spark, data_dir)
    except NoTrainingRows:
        return None


def _load_model_package(
    spark: SparkSession, data_dir: str, package: str | None
) -> ModelPackage:
    return ModelPackage.load(spark, package or _save_starter_package(spark, data_dir))


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package: str | None = None,
) -> DataFrame:
    """Score every unlabelled row, write and validate the submission CSV, and return its rows."""
    scoring_rows = read_table(spark, data_dir, "scoring_rows")
    output_dir = output_dir or new_work_dir(spark, "scoring")
    return scoring.submit(
        _load_model_package(spark, data_dir, package), scoring_rows, output_dir
    )


def csv_to_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV files, train and select a model, and write a submission per scoring file."""
    output_dir = output_dir or new_work_dir(spark, "delivery")
    labelled = ingest_labelled_csv(spark, data_dir, output_dir)
    # Training runs many short Spark jobs, leaving idle cores in between to parse the scoring files.
    steps = [
        partial(train, labelled, grids.SMALL_GRID, output_dir),
        partial(ingest_scoring_csv, spark, data_dir, output_dir),
    ]
    _, scoring_rows = run_concurrently(spark, steps)
    package = ModelPackage.load(spark, package_path(output_dir))
    csv_lines = read_table(spark, data_dir, "scoring_csv_lines")
    return scoring.score_and_write_submissions(
        package, scoring_rows, output_dir, csv_lines
    )


def scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package: str | None = None,
) -> DataFrame:
    """Write a prediction per what-if request, falling back to the rule if no model is usable."""
    requests = scenarios.deduplicate_requests(
        read_table(spark, data_dir, "scenario_requests")
    )
    predictor = scoring.Predictor(
        spark, package or try_save_starter_package(spark, data_dir)
    )
    is_valid = geohash.is_valid(F.col("geohash")).alias("geohash_valid")
    predictions = with_centroid_or_default(predictor.answer(requests)).select(
        "request_id", is_valid, "latitude", "longitude", *scoring.PREDICTION_COLUMNS
    )
    return write_table(
        predictions, output_dir or new_work_dir(spark, "scenarios"), "answers"
    )


def scenario_rule_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score what-if requests with the rule-based fallback used when no package has been saved."""
    requests = scenarios.deduplicate_requests(
        read_table(spark, data_dir, "scenario_requests")
    )
    predictor = scoring.Predictor(spark, package_path(new_work_dir(spark, "untrained")))
    return predictor.answer(requests).select(
        "request_id", "demand", "band", "is_fallback"
    )


def factor_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's rule-based relative weights for time, road, location and weather."""
    return scenarios.factor_shares(read_table(spark, data_dir, "scenario_requests"))


def forecast_attribution(
    spark: SparkSession, data_dir: str, package: str | None = None
) -> DataFrame:
    """Attribute each request's prediction to time, road, location and weather."""
    requests = scenarios.deduplicate_requests(
        read_table(spark, data_dir, "scenario_requests")
    )
    training = filter_training_day(read_table(spark, data_dir, "observations"))
    return explain.attributions(
        _load_model_package(spark, data_dir, package), requests, training
    )


def forecast_hotspots(
    spark: SparkSession, data_dir: str, package: str | None = None
) -> DataFrame:
    """Return the top 20 cells by mean forecast for each forecast day and hour."""
    scoring_rows = read_table(spark, data_dir, "scoring_rows")
    period_cols = ["day_no", "hour"]
    top_cells = rank_cells_by_demand(
        _load_model_package(spark, data_dir, package).score(scoring_rows, "demand"),
        period_cols,
    )
    return (
        top_cells.select(*period_cols, "rank_no", "cell", "n_rows", "mean_demand")
        .withColumn("band", band(F.col("mean_demand")))
        .withColumnRenamed("mean_demand", "mean_forecast")
    )


def day_ahead_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package: str | None = None,
    day: int = VALIDATION_DAY + 1,
) -> DataFrame:
    """Forecast one day's demand for every known cell and 15-minute slot.

    Assumes the training day's median temperature and most frequent weather. The ``day_ahead``
    table is partitioned by day, and a rerun overwrites only that day's partition.
    """
    model = _load_model_package(spark, data_dir, package)
    readings = read_table(spark, data_dir, "observations")
    weather_defaults = (
        compute_imputation_stats(filter_training_day(readings))
        .select("median_temperature", "mode_weather")
        .first()
    )
    forecasts = planning.forecast_day(model, readings, day, *weather_defaults)
    table_path = join(output_dir or new_work_dir(spark, "planning"), "day_ahead")
    written = write_table(forecasts.drop("day_no"), table_path, f"day_no={day}")
    return written.withColumn("day_no", F.lit(day)).select(*forecasts.columns)


def weather_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each cell's demand under each weather condition with the default boosted model."""
    training = filter_training_day(read_table(spark, data_dir, "observations"))
    package = fit_package(training, grids.DEFAULT_CONFIGS[grids.BOOST_DEPTHWISE])
    return explain.weather_outlook(package, read_table(spark, data_dir, "scoring_rows"))


def feature_importance(
    spark: SparkSession, data_dir: str, package: str | None = None
) -> DataFrame:
    """Return the saved model's 15 most important features."""
    return explain.importance_ranking(
        spark, _load_model_package(spark, data_dir, package)
    )


def unseen_cell_accuracy(
    spark: SparkSession, data_dir: str, package: str | None = None
) -> DataFrame:
    """Compare the saved model's validation accuracy on cells seen and unseen during training."""
    validation = filter_validation_day(read_table(spark, data_dir, "observations"))
    return explain.accuracy_by_familiarity(
        _load_model_package(spark, data_dir, package), validation
    )


def model_package_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload a package, then report its metadata and whether any forecast changed."""
    split = split_on_fixed_days(read_table(spark, data_dir, "observations"))
    path = package_path(output_dir or new_work_dir(spark, "starter"))
    original = evaluate_package(
        fit_package(split.training, STARTER_SETTING), split.validation
    )
    original.save(path)
    loaded = ModelPackage.load(spark, path)

    statistics = loaded.statistics
    has_changed = F.abs(F.col("after") - F.col("before")) > _SAME_FORECAST
    return loaded.score(original.score(split.validation, "before"), "after").agg(
        F.lit(loaded.family).alias("model_name"),
        F.lit(",".join(loaded.feature_names)).alias("feature_names"),
        F.lit(loaded.fast_mode).alias("fast_mode"),
        F.lit(statistics.median_temperature).alias("median_temperature"),
        F.lit(statistics.mean_demand).alias("mean_demand"),
        F.lit(statistics.encoding().count()).cast("long").alias("encoded_geohashes"),
        F.lit(loaded.metrics["rmse"]).cast("double").alias("stored_rmse"),
        F.sqrt(F.avg((F.col("after") - F.col("demand")) ** 2)).alias("reloaded_rmse"),
        F.count("*").alias("rows_compared"),
        F.count_if(has_changed).alias("changed_forecasts"),
    )
