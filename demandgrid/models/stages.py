"""Feature engineering as Spark ML pipeline stages, for use with any Spark ML estimator."""

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from demandgrid.operators.features import FeatureStatistics, fit_features
from demandgrid.schema import FEATURE_COLUMNS


class Featurizer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the feature statistics from readings."""

    def _fit(self, dataset: DataFrame) -> "FeaturizerModel":
        return FeaturizerModel(fit_features(dataset))


class FeaturizerModel(Model, MLReadable, MLWritable):
    """Adds the 20 feature columns, with nulls filled with 0, and the ``features`` vector."""

    def __init__(self, statistics: FeatureStatistics):
        super().__init__()
        self.statistics = statistics

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.statistics.transform(dataset).fillna(0, list(FEATURE_COLUMNS))
        return VectorAssembler(
            inputCols=list(FEATURE_COLUMNS), outputCol="features"
        ).transform(features)

    def write(self) -> MLWriter:
        """Return the writer that a fitted ``Pipeline`` uses to save this stage."""
        return _FeaturizerModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader for loading a saved stage."""
        return _FeaturizerModelReader()


class _FeaturizerModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.statistics.write(path)


class _FeaturizerModelReader(MLReader):
    def load(self, path: str) -> FeaturizerModel:
        return FeaturizerModel(FeatureStatistics.read(self.sparkSession, path))
