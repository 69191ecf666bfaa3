"""The model package: the self-contained artifact that training writes and scoring loads."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions.demand import clip
from demandgrid.models.forest import ForestModel
from demandgrid.models.grids import FOREST, LINEAR
from demandgrid.models.linear import LinearModel
from demandgrid.models.trees import TreeModel
from demandgrid.operators.features import FeatureStatistics, build_model_inputs
from demandgrid.session import run_concurrently
from demandgrid.sources import storage
from demandgrid.sources.commits import Commits

Model = LinearModel | ForestModel | TreeModel

_METADATA_FILE = "package.json"
_MODEL_FOLDER = "model"
_METADATA_FIELDS = ("family", "params", "metrics", "fast_mode", "trained_at")


@dataclass(frozen=True)
class ModelPackage:
    """A fitted model with its feature statistics and training metadata."""

    statistics: FeatureStatistics
    model: Model
    family: str
    params: str
    metrics: dict[str, float | None] = field(default_factory=dict)
    fast_mode: bool = True
    trained_at: str = field(default_factory=lambda: datetime.now(UTC).isoformat())

    @property
    def feature_names(self) -> Sequence[str]:
        """The feature names, in the order the model expects."""
        return self.statistics.feature_names

    def inputs(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the model's input columns, aligned to the saved feature names."""
        features = self.statistics.transform(df)
        passthrough_cols = [
            name for name in df.columns if name not in self.feature_names
        ]
        return features.select(
            *passthrough_cols, *build_model_inputs(features, self.feature_names)
        )

    def score(self, df: DataFrame, output_col: str = "forecast") -> DataFrame:
        """Add the forecast, clipped to [0, 1], as ``output_col``. Other columns are unchanged."""
        # Preserve the original temperature, the only input column the feature transform modifies.
        features = self.statistics.transform(
            df.withColumn("_as_given", F.col("temperature"))
        )
        raw = self.model.with_forecast(
            features, build_model_inputs(features, self.feature_names), output_col
        )
        scored = raw.withColumns(
            {output_col: clip(F.col(output_col)), "temperature": F.col("_as_given")}
        )
        return scored.select(*dict.fromkeys([*df.columns, output_col]))

    def save(self, path: str) -> None:
        """Save the package, replacing the previous version only once the write is complete."""
        spark = self.statistics.location_totals.sparkSession
        metadata = {name: getattr(self, name) for name in _METADATA_FIELDS}

        def write_package(folder: str) -> None:
            write_model = partial(_write_model, spark, self.model, folder)
            model_metadata, _ = run_concurrently(
                spark, [write_model, partial(self.statistics.write, folder)]
            )
            content = json.dumps(metadata | model_metadata, indent=2).encode()
            storage.write_bytes(spark, storage.join(folder, _METADATA_FILE), content)

        Commits(spark, path).add(write_package)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelPackage":
        """Load the latest package committed at ``path``."""
        folder = Commits(spark, path).latest()
        if folder is None:
            raise FileNotFoundError(
                f"Model package not found at {path}; run training first"
            )
        model_metadata = json.loads(
            storage.read_bytes(spark, storage.join(folder, _METADATA_FILE))
        )
        metadata = {name: model_metadata.pop(name) for name in _METADATA_FIELDS}
        model = _read_model(spark, metadata["family"], folder, model_metadata)
        return cls(FeatureStatistics.read(spark, folder), model, **metadata)


def _write_model(spark: SparkSession, model: Model, folder: str) -> dict:
    """Write the model and return its model-specific metadata."""
    folder = storage.join(folder, _MODEL_FOLDER)
    if isinstance(model, ForestModel):
        return model.write(folder)
    table = model.to_table()
    spark.createDataFrame(table).coalesce(1).write.parquet(folder)
    return {"base": model.base, "model_rows": len(table)}


def _read_model(
    spark: SparkSession, family: str, folder: str, model_metadata: dict
) -> Model:
    folder = storage.join(folder, _MODEL_FOLDER)
    if family == FOREST:
        return ForestModel.read(folder, **model_metadata)
    table = spark.read.parquet(folder).toArrow()
    if len(table) != model_metadata["model_rows"]:
        raise ValueError(f"The model in {folder} is incomplete")
    return (LinearModel if family == LINEAR else TreeModel).from_table(
        model_metadata["base"], table
    )
