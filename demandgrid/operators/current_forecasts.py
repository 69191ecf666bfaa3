"""A persistent table of the latest usable forecast for each reading."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators.copies import newest_per_key
from demandgrid.operators.evaluation import usable_forecasts
from demandgrid.sources.commits import SnapshotTable, shard_for_id
from demandgrid.sources.storage import OwnFolder
from demandgrid.sources.tables import write_table

_SCHEMA = (
    "obs_id bigint, trained_at timestamp, run_id bigint, model_name string, forecast double,"
    " shard bigint"
)

# Ids are sharded in contiguous ranges of 2**_STRETCH_BITS, since a run covers recent readings.
_STRETCH_BITS = 16


class CurrentForecasts:
    """Forecast table with idempotent, order-independent upserts that keep the latest run's value.

    Set ``stretch_bits`` once per table, so that a run spans at most a few hundred id ranges.
    """

    def __init__(
        self, spark: SparkSession, path: str, stretch_bits: int = _STRETCH_BITS
    ):
        self._table = SnapshotTable(spark, path, _SCHEMA, partition_by="shard")
        self._shard = shard_for_id("obs_id", stretch_bits)

    def _merge_run(self, run: Row, forecasts: DataFrame) -> None:
        """Upsert one run's forecasts, atomically rewriting the affected shards."""
        updates = forecasts.filter(F.col("run_id") == run.run_id).withColumns(
            {
                "trained_at": F.timestamp_micros(F.lit(run.trained_micros)),
                "model_name": F.lit(run.model_name),
            }
        )
        existing = self._table.read().filter(F.col("shard").isin(run.shards))
        merged = newest_per_key(
            existing.unionByName(updates), "obs_id", ["trained_at", "run_id"]
        )
        # Rebalance so that each task does not write a small file to every shard.
        self._table.replace(
            merged.hint("rebalance", "shard") if len(run.shards) > 1 else merged
        )

    def merge(self, runs: DataFrame, raw_forecasts: DataFrame) -> None:
        """Upsert runs one at a time. Forecasts are read once and staged, partitioned by run."""
        staging_dir = OwnFolder.shared(runs.sparkSession, "runs")
        forecasts = usable_forecasts(raw_forecasts).withColumn("shard", self._shard)
        forecasts = write_table(
            forecasts, staging_dir.path, "forecasts", partition_by=["run_id"]
        )
        shards_by_run = forecasts.groupBy("run_id").agg(
            F.collect_set("shard").alias("shards")
        )
        run_info = runs.withColumn("trained_micros", F.unix_micros("trained_at")).drop(
            "trained_at"
        )
        for run in run_info.join(shards_by_run, "run_id").toLocalIterator():
            self._merge_run(run, forecasts)
        staging_dir.discard()

    def read(self) -> DataFrame:
        """Return each reading's current forecast and the run that produced it."""
        return self._table.read().drop("trained_at", "shard")
