"""Batch scoring and what-if predictions using a saved model package."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions.demand import band
from demandgrid.models.package import ModelPackage
from demandgrid.operators.scenarios import with_rule_based_forecast
from demandgrid.schema import TABLE_SCHEMAS
from demandgrid.session import is_cancellation
from demandgrid.sources.submission import write_submission
from demandgrid.sources.tables import create_local_dataframe, write_table

logger = logging.getLogger(__name__)

PREDICTION_COLUMNS = ("demand", "band", "model_name", "is_fallback")


def submit(package: ModelPackage, df: DataFrame, output_dir: str) -> DataFrame:
    """Score unlabelled rows, write them as a single submission and return the written rows."""
    return write_submission(package.score(df, "demand"), output_dir)


def score_and_write_submissions(
    package: ModelPackage,
    df: DataFrame,
    output_dir: str,
    files: DataFrame | None = None,
) -> DataFrame:
    """Score ingested CSV rows, then write the ``forecasts`` table and a submission in line order.

    If ``files`` is given, write a separate submission for each ``file_id`` in it.
    """
    scored = package.score(df, "demand").select(
        "file_id",
        "line_no",
        "row_id",
        F.lit(package.family).alias("model_name"),
        "demand",
    )
    forecasts = write_table(scored, output_dir, "forecasts")
    write_submission(forecasts.orderBy("file_id", "line_no"), output_dir, files)
    return forecasts


def _try_load_package(spark: SparkSession, path: str) -> ModelPackage | None:
    """Load the package, returning None if a full read or a test prediction fails."""
    try:
        package = ModelPackage.load(spark, path)
        package.statistics.location_totals.write.format("noop").mode("append").save()
        package.score(
            create_local_dataframe(spark, [[0, ""]], TABLE_SCHEMAS["scoring_rows"])
        ).collect()
    except Exception as error:
        if is_cancellation(error):
            raise
        logger.warning("Answering by rule, since there is no working model: %s", error)
        return None
    return package


class Predictor:
    """Scores requests with the saved model, or with a rule-based fallback if none is usable.

    The package is validated once, in isolation, at construction. Cancellations and failures to
    read requests or write predictions are not model failures and propagate to the caller.
    """

    def __init__(self, spark: SparkSession, package_path: str | None):
        self._package = _try_load_package(spark, package_path) if package_path else None

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the requests with the ``PREDICTION_COLUMNS`` added."""
        if self._package is None:
            return with_rule_based_forecast(requests)
        return self._package.score(requests, "demand").withColumns(
            {
                "band": band(F.col("demand")),
                "model_name": F.lit(self._package.family),
                "is_fallback": F.lit(False),
            }
        )
