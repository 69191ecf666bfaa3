"""Grid search over model configs with k-fold cross-validation."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.models import grids
from demandgrid.models.boosting import fit_boosted
from demandgrid.models.forest import fit_forests
from demandgrid.models.grids import Fit, ModelConfig
from demandgrid.models.linear import fit_linear
from demandgrid.models.package import Model
from demandgrid.models.trees import TreeModel, predict_with_models
from demandgrid.schema import FEATURE_COLUMNS
from demandgrid.session import run_concurrently

FITTERS = {
    grids.LINEAR: fit_linear,
    grids.FOREST: fit_forests,
    grids.BOOST_DEPTHWISE: fit_boosted,
    grids.BOOST_LEAFWISE: fit_boosted,
}

# Maximum combined size of the boosted models scored in a single scan.
_MAX_MODEL_BYTES_PER_SCAN = 2**26

_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class GridSearchResult:
    """Per-fold mean squared errors for each config, and any models already refitted on all rows."""

    fold_errors: dict[ModelConfig, list[float]]
    refitted: dict[ModelConfig, Model]

    def mean_error(self, config: ModelConfig) -> float:
        """Return a config's mean squared error, averaged over the folds."""
        return fmean(self.fold_errors[config])

    def best(self, family: str) -> ModelConfig:
        """Return the family's lowest-error config. Ties within rounding error go to the first."""
        configs = [config for config in self.fold_errors if config.family == family]
        min_error = min(map(self.mean_error, configs))
        return next(
            c for c in configs if self.mean_error(c) <= min_error * (1 + _TIE_TOLERANCE)
        )


def group_by_fitter(settings: Sequence[ModelConfig]) -> list[list[ModelConfig]]:
    """Group configs by their fit function. Both boosted families share one group."""
    groups: dict[Callable, list[ModelConfig]] = {}
    for config in settings:
        groups.setdefault(FITTERS[config.family], []).append(config)
    return list(groups.values())


def fit_models(
    examples: DataFrame, settings: Sequence[ModelConfig]
) -> dict[ModelConfig, Model]:
    """Fit one model per config on all examples. The configs must share a fit function."""
    return dict(
        zip(settings, FITTERS[settings[0].family](examples, list(map(Fit, settings))))
    )


def fit_model(examples: DataFrame, config: ModelConfig) -> Model:
    """Fit a single model on all examples."""
    return fit_models(examples, [config])[config]


def _batch_models(models: Sequence[TreeModel]) -> Iterator[list[TreeModel]]:
    batch: list[TreeModel] = []
    for model in models:
        if batch and sum(m.nbytes for m in (*batch, model)) > _MAX_MODEL_BYTES_PER_SCAN:
            yield batch
            batch = []
        batch.append(model)
    yield batch


def _mean_squared_errors(held_out: DataFrame, models: Sequence[Model]) -> list[float]:
    """Compute the mean squared error of each model's unclipped forecasts."""
    inputs = [F.col(name) for name in FEATURE_COLUMNS]

    def mse_expr(forecast: Column) -> Column:
        return F.avg((forecast - F.col("demand")) ** 2)

    if not isinstance(models[0], TreeModel):
        scored_dfs = (
            model.with_forecast(held_out, inputs, "forecast") for model in models
        )
        return [df.agg(mse_expr(F.col("forecast"))).first()[0] for df in scored_dfs]
    errors: list[float] = []
    for batch in _batch_models(models):
        df = held_out.withColumn(
            "all", predict_with_models(held_out.sparkSession, batch, inputs)
        )
        errors += df.agg(
            *[mse_expr(F.col("all")[i]) for i in range(len(batch))]
        ).first()
    return errors


def cross_validate(
    examples: DataFrame,
    settings: Sequence[ModelConfig],
    folds: int,
    refit_all: bool = False,
) -> GridSearchResult:
    """Run k-fold cross-validation for configs that share a fit function."""
    held_out = [*range(folds), *([None] if refit_all else [])]
    fits = [Fit(config, fold) for fold in held_out for config in settings]
    models = dict(zip(fits, FITTERS[settings[0].family](examples, fits)))
    scoring_tasks = [
        partial(
            _mean_squared_errors,
            examples.filter(F.col("fold") == fold),
            [models[Fit(config, fold)] for config in settings],
        )
        for fold in range(folds)
    ]
    errors_by_config = zip(*run_concurrently(examples.sparkSession, scoring_tasks))
    return GridSearchResult(
        {config: list(errors) for config, errors in zip(settings, errors_by_config)},
        {fit.setting: model for fit, model in models.items() if fit.held_out is None},
    )
