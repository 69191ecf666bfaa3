"""Streaming jobs for what-if scenario requests.

Retries can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Processed
request IDs are persisted in a table instead of in streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import geohash
from demandgrid.functions.demand import BANDS, band, rule_demand
from demandgrid.models.scoring import Predictor
from demandgrid.sources.commits import AppendTable, ShardedHistoryTable, sum_by_key
from demandgrid.streaming.job import StreamJob

_WINDOW = "15 minutes"


class ScenarioForecasts(StreamJob):
    """Produce one forecast per request, using the model package available at job creation."""

    def __init__(self, spark: SparkSession, job_dir: str, package_path: str | None):
        super().__init__(spark, job_dir)
        self._responder = Predictor(spark, package_path)
        self._answers = ShardedHistoryTable(
            spark,
            self.path("answers"),
            "request_id bigint, requested_at timestamp, demand double, band string,"
            " is_fallback boolean",
            ["request_id"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._answers.append_unseen(batch_df, batch_id, self._responder.answer)

    def result(self) -> DataFrame:
        return self._answers.read()


class RequestWindows(StreamJob):
    """Aggregate volume, invalid geohashes and rule-based demand per 15-minute event-time window."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._counted = ShardedHistoryTable(
            spark,
            self.path("counted_requests"),
            "request_id bigint, window_start timestamp, is_valid boolean, demand double",
            ["request_id"],
        )
        self._windows = AppendTable(
            spark,
            self.path("request_windows"),
            "window_start timestamp, n_requests bigint, n_invalid_geohash bigint,"
            " demand_sum double, n_low bigint, n_moderate bigint, n_high bigint",
            merge=sum_by_key("window_start"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "request_id",
            F.window("requested_at", _WINDOW).start.alias("window_start"),
            geohash.is_valid(F.col("geohash")).alias("is_valid"),
            rule_demand().alias("demand"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_requests_df = self._counted.append_unseen(batch_df, batch_id)
        batch_metrics_df = new_requests_df.groupBy("window_start").agg(
            F.count("*").alias("n_requests"),
            F.count_if(~F.col("is_valid")).alias("n_invalid_geohash"),
            F.sum("demand").alias("demand_sum"),
            *[
                F.count_if(band(F.col("demand")) == name).alias(f"n_{name}")
                for name in BANDS
            ],
        )
        self._windows.append(batch_metrics_df, batch_id)

    def result(self) -> DataFrame:
        totals_df = self._windows.read()
        metrics_df = totals_df.withColumn(
            "demand_sum", F.col("demand_sum") / F.col("n_requests")
        )
        return metrics_df.withColumnRenamed("demand_sum", "mean_demand")
