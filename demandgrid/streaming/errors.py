"""Running forecast error metrics, computed from streams of forecasts and actual demand."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators.evaluation import usable_forecasts
from demandgrid.session import run_concurrently
from demandgrid.sources.commits import AppendTable, ShardedHistoryTable, sum_by_key
from demandgrid.streaming.job import StreamJob


def union_forecasts_and_actuals(
    forecasts_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Union usable forecasts with actual demand. Only forecast rows have a ``run_id``."""
    actuals_df = observations_df.select("obs_id", "demand")
    return usable_forecasts(forecasts_df).unionByName(
        actuals_df, allowMissingColumns=True
    )


class ForecastErrors(StreamJob):
    """Tracks error metrics per run from the :func:`union_forecasts_and_actuals` stream.

    Either side of the join may arrive arbitrarily late, so both are persisted in tables rather
    than in streaming state. A pair is counted in the first batch in which both sides are available.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._forecasts = ShardedHistoryTable(
            spark,
            self.path("forecasts"),
            "obs_id bigint, run_id bigint, forecast double",
            ["obs_id", "run_id"],
        )
        self._truth = ShardedHistoryTable(
            spark, self.path("true_demand"), "obs_id bigint, demand double", ["obs_id"]
        )
        self._sums = AppendTable(
            spark,
            self.path("error_sums"),
            "run_id bigint, n_pairs bigint, squared double, absolute double, signed double",
            merge=sum_by_key("run_id"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        forecasts_df = batch_df.filter(F.isnotnull("run_id"))
        actuals_df = batch_df.filter(F.isnull("run_id"))
        new_forecasts_df, new_actuals_df = run_concurrently(
            self.spark,
            [
                partial(self._forecasts.append_unseen, forecasts_df, batch_id),
                partial(self._truth.append_unseen, actuals_df, batch_id),
            ],
        )
        stored_actuals_df = self._truth.near(new_forecasts_df)
        prior_forecasts_df = self._forecasts.near(new_actuals_df, before=batch_id)
        pairs_df = new_forecasts_df.join(stored_actuals_df, "obs_id").unionByName(
            prior_forecasts_df.join(new_actuals_df, "obs_id")
        )

        error = F.col("forecast") - F.col("demand")
        error_sums_df = pairs_df.groupBy("run_id").agg(
            F.count("*").alias("n_pairs"),
            F.sum(error * error).alias("squared"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error).alias("signed"),
        )
        self._sums.append(error_sums_df, batch_id)

    def result(self) -> DataFrame:
        n_pairs = F.col("n_pairs")
        return self._sums.read().select(
            "run_id",
            n_pairs,
            F.sqrt(F.col("squared") / n_pairs).alias("rmse"),
            (F.col("absolute") / n_pairs).alias("mae"),
            (F.col("signed") / n_pairs).alias("bias"),
        )
