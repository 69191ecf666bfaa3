"""Streaming jobs for labelled observations. None uses a watermark, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions.clock import extract_hour
from demandgrid.functions.demand import band
from demandgrid.operators.copies import newest_per_key
from demandgrid.operators.encoding import encode_totals, overall_mean_subquery
from demandgrid.operators.grid import aggregate_demand, filter_valid_cell_and_time
from demandgrid.schema import TABLE_SCHEMAS
from demandgrid.sources.commits import (
    AppendTable,
    ShardedHistoryTable,
    SnapshotTable,
    sum_by_key,
)
from demandgrid.streaming.job import StreamJob


class ObservationStore(StreamJob):
    """Store the observation history by day, deduplicated on ``obs_id``.

    Deduplication checks the stored table, which avoids unbounded in-memory state.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = TABLE_SCHEMAS["observations"]
        self._history = ShardedHistoryTable(
            spark, self.path("history"), schema, ["obs_id"], "day_no"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.append_unseen(batch_df)

    def result(self) -> DataFrame:
        return self._history.read()


class HourlyDemand(StreamJob):
    """Aggregate demand by day and hour. The streaming state holds one small row per group."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._curve = SnapshotTable(
            spark,
            self.path("hourly_demand"),
            "day_no int, hour int, n_rows bigint, mean_demand double, max_demand double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(
            "day_no", extract_hour("time_of_day").alias("hour")
        ).agg(
            F.count("*").alias("n_rows"),
            F.avg("demand").alias("mean_demand"),
            F.max("demand").alias("max_demand"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._curve.replace(batch_df.filter(F.isnotnull("hour")))

    def result(self) -> DataFrame:
        return self._curve.read()


class LocationEncoding(StreamJob):
    """Maintain the target encoding for each location.

    Only running totals are stored. The encoding is computed on read because each batch changes
    the global mean, and therefore the encoding of every location.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._totals = AppendTable(
            spark,
            self.path("location_totals"),
            "geohash string, n_rows bigint, demand_sum double",
            merge=sum_by_key("geohash"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("geohash", "demand")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.append(aggregate_demand(batch_df, "geohash"), batch_id)

    def result(self) -> DataFrame:
        totals_df = self._totals.read()
        return encode_totals(totals_df, overall_mean_subquery(totals_df))


class LatestCellDemand(StreamJob):
    """Track the latest observation for each cell by event time rather than arrival time."""

    _RECENCY = ("day_no", "hour", "minute", "obs_id")

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._latest = AppendTable(
            spark,
            self.path("latest_cell_demand"),
            "cell string, obs_id bigint, day_no int, hour int, minute int, demand double",
            merge=lambda df: newest_per_key(df, "cell", self._RECENCY).select(
                *df.columns
            ),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_cell_and_time(stream_df).select(
            "cell", *self._RECENCY, "demand"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._latest.append(batch_df)

    def result(self) -> DataFrame:
        return self._latest.read().withColumn("band", band(F.col("demand")))
