"""Backfills that run each streaming job to completion over historical data in micro-batches.

Rerunning a backfill with the same ``output_dir`` resumes where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from demandgrid.plans.forecasting import try_save_starter_package
from demandgrid.sources.storage import new_work_dir
from demandgrid.sources.tables import read_table
from demandgrid.streaming import errors, readings, requests
from demandgrid.streaming.deliveries import DeliveryLoader
from demandgrid.streaming.feeds import backfill_rows, backfill_table
from demandgrid.streaming.job import StreamJob


def _history(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    return backfill_table(job.spark, data_dir, table, job.folder)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming labelled CSV file exactly once and return per-file load statistics."""
    lines = read_table(spark, data_dir, "labelled_csv_lines")
    job = DeliveryLoader.for_table(output_dir or new_work_dir(spark, "stream"), lines)
    file_ids = lines.select("file_id").distinct().orderBy("file_id")
    return job.catch_up(backfill_rows(file_ids, job.path("backfill")))


def stream_observation_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming readings by day into a deduplicated history table and return it."""
    job = readings.ObservationStore(spark, output_dir or new_work_dir(spark, "stream"))
    return job.catch_up(_history(job, data_dir, "observations"))


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate demand by day and hour."""
    job = readings.HourlyDemand(spark, output_dir or new_work_dir(spark, "stream"))
    return job.catch_up(_history(job, data_dir, "observations"))


def stream_target_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the geohash target encoding without rescanning historical data."""
    job = readings.LocationEncoding(spark, output_dir or new_work_dir(spark, "stream"))
    return job.catch_up(_history(job, data_dir, "observations"))


def stream_latest_cell_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest reading and demand band per cell for a live map."""
    job = readings.LatestCellDemand(spark, output_dir or new_work_dir(spark, "stream"))
    return job.catch_up(_history(job, data_dir, "observations"))


def stream_scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    package: str | None = None,
) -> DataFrame:
    """Score incoming scenario requests with the saved model, once per request."""
    package = package or try_save_starter_package(spark, data_dir)
    job = requests.ScenarioForecasts(
        spark, output_dir or new_work_dir(spark, "stream"), package
    )
    return job.catch_up(_history(job, data_dir, "scenario_requests"))


def stream_request_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate deduplicated scenario requests over 15-minute event-time windows."""
    job = requests.RequestWindows(spark, output_dir or new_work_dir(spark, "stream"))
    return job.catch_up(_history(job, data_dir, "scenario_requests"))


def stream_forecast_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track error metrics per run, matching forecasts to actuals regardless of arrival order."""
    job = errors.ForecastErrors(spark, output_dir or new_work_dir(spark, "stream"))
    streams = [
        _history(job, data_dir, table)
        for table in ("outside_forecasts", "observations")
    ]
    return job.catch_up(errors.union_forecasts_and_actuals(*streams))
