"""Jobs that evaluate baselines and the external forecasts submitted by other teams."""

from pyspark.sql import DataFrame, SparkSession

from demandgrid.operators import evaluation
from demandgrid.operators.current_forecasts import CurrentForecasts
from demandgrid.operators.splits import split_on_fixed_days
from demandgrid.sources.storage import join, new_work_dir
from demandgrid.sources.tables import read_table


def _read_forecasts_and_actuals(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("outside_forecasts", "observations")
    ]


def forecast_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, out-of-range and duplicate forecasts and unknown or uncovered IDs per run."""
    runs = read_table(spark, data_dir, "forecast_runs")
    return evaluation.sanity_counts(runs, *_read_forecasts_and_actuals(spark, data_dir))


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error metrics against actual demand and flag the best run."""
    runs = read_table(spark, data_dir, "forecast_runs")
    return evaluation.leaderboard(runs, *_read_forecasts_and_actuals(spark, data_dir))


def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's under- and over-forecasting by hour, road type and weather."""
    return evaluation.errors_by_segment(*_read_forecasts_and_actuals(spark, data_dir))


def forecast_worst_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 cells that contribute most to each run's squared error."""
    return evaluation.worst_cells(*_read_forecasts_and_actuals(spark, data_dir))


def band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix of actual and forecast demand bands."""
    return evaluation.band_confusion(*_read_forecasts_and_actuals(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for the rule-based forecast and three simple baselines."""
    split = split_on_fixed_days(read_table(spark, data_dir, "observations"))
    return evaluation.baseline_errors(split.training, split.validation)


def current_forecast_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the runs in ``forecast_runs``, one at a time, into the table of latest forecasts."""
    runs = read_table(spark, data_dir, "forecast_runs")
    external_forecasts = read_table(spark, data_dir, "outside_forecasts")
    base_dir = output_dir or new_work_dir(spark, "forecasts")
    current_forecasts = CurrentForecasts(spark, join(base_dir, "current_forecasts"))
    current_forecasts.merge(runs, external_forecasts)
    return current_forecasts.read()
