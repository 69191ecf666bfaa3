"""The 20 model features and the training statistics used to compute them."""

import json
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from demandgrid import settings
from demandgrid.functions import clock
from demandgrid.functions.values import encode_category, indicator, nan_to_null
from demandgrid.operators.encoding import encode_totals
from demandgrid.operators.grid import aggregate_demand, with_centroid_or_default
from demandgrid.operators.quantiles import median
from demandgrid.operators.skew import lookup_join, estimate_row_bytes
from demandgrid.schema import FEATURE_COLUMNS
from demandgrid.session import run_concurrently
from demandgrid.sources import storage
from demandgrid.sources.commits import Commits

logger = logging.getLogger(__name__)

_LOCATION_TOTALS_SCHEMA = "geohash string, n_rows bigint, demand_sum double, latitude double, longitude double"
_LOCATION_FEATURES = ("latitude", "longitude", "geohash_encoded")
_WEEKEND_DAYS = (5, 6)
_TOTALS_FOLDER = "location_totals"
_SCALARS_FILE = "feature_statistics.json"


@dataclass(frozen=True)
class FeatureStatistics:
    """Feature statistics fitted on the training data.

    ``location_totals`` holds the demand totals and coordinates of each geohash string. It grows
    with the data, so it stays a DataFrame; ``location_bytes`` determines the join strategy.
    """

    location_totals: DataFrame
    median_temperature: float
    mean_demand: float
    location_bytes: int
    feature_names: Sequence[str] = FEATURE_COLUMNS

    def encoding(self) -> DataFrame:
        """Return each known location's totals with ``global_mean`` and ``geohash_encoded``."""
        return encode_totals(self.location_totals, F.lit(self.mean_demand))

    def _locate(self, df: DataFrame) -> DataFrame:
        """Add coordinates and ``geohash_encoded``, using the global mean for unseen locations.

        Known geohashes were decoded during fitting, so only unseen ones are decoded here.
        """
        lookup = self.encoding().select(
            "geohash", F.struct(*_LOCATION_FEATURES).alias("_known")
        )
        joined = lookup_join(
            df, lookup, ["geohash"], table_bytes=self.location_bytes, hashed=True
        )
        joined = joined.withColumns(
            {
                "_unknown": F.when(F.isnull("_known"), F.col("geohash")),
                "geohash_encoded": F.lit(self.mean_demand),
            }
        )
        location_cols = {
            name: F.coalesce(f"_known.{name}", name) for name in _LOCATION_FEATURES
        }
        return with_centroid_or_default(joined, "_unknown").withColumns(location_cols)

    def transform(
        self,
        df: DataFrame,
        repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Compute the features from the nine input columns and append them as the last columns.

        ``repartition_fn``, if given, is applied after the location join. Derived features are
        computed afterwards to keep them out of the shuffle.
        """
        temperature = F.coalesce(
            nan_to_null("temperature"), F.lit(self.median_temperature)
        )
        parsed = df.withColumns(
            {
                "temperature": temperature,
                "hour": clock.extract_hour("time_of_day", settings.DEFAULT_HOUR),
                "minute": clock.extract_minute("time_of_day", settings.DEFAULT_MINUTE),
                **encode_categoricals(),
            }
        )
        passthrough_cols = [name for name in df.columns if name not in FEATURE_COLUMNS]
        enriched = self._locate(parsed)
        partitioned = repartition_fn(enriched) if repartition_fn else enriched
        return partitioned.withColumns(_derived_features()).select(
            *passthrough_cols, *FEATURE_COLUMNS
        )

    def write(self, folder: str) -> None:
        """Write the statistics to a new folder."""
        self.location_totals.write.parquet(storage.join(folder, _TOTALS_FOLDER))
        scalars = {
            name: value
            for name, value in vars(self).items()
            if name != "location_totals"
        }
        spark = self.location_totals.sparkSession
        content = json.dumps(scalars, indent=2).encode()
        storage.write_bytes(spark, storage.join(folder, _SCALARS_FILE), content)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "FeatureStatistics":
        """Read the statistics from ``folder``."""
        scalars = json.loads(
            storage.read_bytes(spark, storage.join(folder, _SCALARS_FILE))
        )
        totals = spark.read.schema(_LOCATION_TOTALS_SCHEMA).parquet(
            storage.join(folder, _TOTALS_FOLDER)
        )
        return cls(totals, **scalars)

    def save(self, path: str) -> None:
        """Commit the statistics as a standalone artifact, superseding any version at ``path``."""
        Commits(self.location_totals.sparkSession, path).add(self.write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureStatistics":
        """Load the latest statistics committed at ``path``."""
        folder = Commits(spark, path).latest()
        if folder is None:
            raise FileNotFoundError(f"Feature statistics not found at {path}")
        return cls.read(spark, folder)


def encode_categoricals() -> dict[str, Column]:
    """Return numeric encodings of the four categorical inputs."""
    return {
        "large_vehicles_encoded": indicator(F.col("large_vehicles") == "Allowed"),
        "landmarks_encoded": indicator(F.col("landmarks") == "Yes"),
        "road_type_encoded": encode_category(F.col("road_type"), settings.ROAD_TYPES),
        "weather_encoded": encode_category(F.col("weather"), settings.WEATHER_TYPES),
    }


def _derived_features() -> dict[str, Column]:
    hours = clock.fractional_hour(F.col("hour"), F.col("minute"))
    angle = math.tau * hours / clock.HOURS_PER_DAY
    weekday = F.pmod("day_no", F.lit(7))
    return {
        "time_of_day_fraction": hours,
        "sin_time": F.sin(angle),
        "cos_time": F.cos(angle),
        "is_rush_hour": indicator(clock.is_rush_hour(F.col("hour"))),
        "day_of_week": weekday,
        "is_weekend": indicator(weekday.isin(*_WEEKEND_DAYS)),
        "traffic_intensity": F.col("lanes").cast("long")
        * (1 + F.col("large_vehicles_encoded")),
        "temp_deviation": F.col("temperature") - settings.DEFAULT_TEMPERATURE,
    }


def median_temperature(training: DataFrame) -> float:
    """Return the median temperature for imputation, or the default if there are no values."""
    median_value = median(training, "temperature")
    return settings.DEFAULT_TEMPERATURE if median_value is None else median_value


def _fit_location_stats(training: DataFrame) -> tuple[DataFrame, Row]:
    if "demand" not in training.columns:
        training = training.limit(0).withColumn("demand", F.lit(0.0))
    totals = storage.materialize(
        with_centroid_or_default(aggregate_demand(training, "geohash"))
    )
    mean_demand = F.sum("demand_sum") / F.sum("n_rows")
    summary = totals.agg(
        F.coalesce(mean_demand, F.lit(settings.DEFAULT_DEMAND)).alias("mean_demand"),
        F.zeroifnull(F.sum(estimate_row_bytes(totals))).alias("location_bytes"),
    )
    return totals, summary.first()


def fit_features(training: DataFrame) -> FeatureStatistics:
    """Fit the statistics. Without a ``demand`` column, all locations are treated as unseen."""
    (totals, summary), temperature = run_concurrently(
        training.sparkSession,
        [partial(_fit_location_stats, training), partial(median_temperature, training)],
    )
    return FeatureStatistics(totals, temperature, **summary.asDict())


def align_features(features: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return feature columns in the order of ``names``, using 0 for missing columns."""
    missing_cols = [name for name in names if name not in features.columns]
    if missing_cols:
        logger.warning("Absent features are set to 0: %s", ", ".join(missing_cols))
    return [
        F.lit(0.0).alias(name) if name in missing_cols else F.col(name)
        for name in names
    ]


def build_model_inputs(
    features: DataFrame, names: Sequence[str] = FEATURE_COLUMNS
) -> list[Column]:
    """Return the aligned feature columns as doubles, with nulls replaced by 0."""
    aligned = align_features(features, names)
    zero = F.lit(0.0)
    return [F.coalesce(value, zero).alias(name) for name, value in zip(names, aligned)]
