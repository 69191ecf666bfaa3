"""The training job: split, fit the features, tune each family, and package the best model."""

import logging
import time
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.models.examples import NoTrainingRows, cached_examples, to_examples
from demandgrid.models.explain import importance_ranking
from demandgrid.models.grids import FOREST, LINEAR, Grid, ModelConfig
from demandgrid.models.package import ModelPackage
from demandgrid.models.search import (
    cross_validate,
    fit_model,
    fit_models,
    group_by_fitter,
)
from demandgrid.operators.evaluation import error_metrics
from demandgrid.operators.features import FeatureStatistics, fit_features
from demandgrid.operators.splits import (
    Split,
    split_by_day,
    sample_trial_split,
    with_folds,
)
from demandgrid.schema import INPUT_COLUMNS
from demandgrid.session import run_concurrently, is_cancellation
from demandgrid.sources import storage
from demandgrid.sources.tables import create_local_dataframe, write_tables

logger = logging.getLogger(__name__)

_LEADERBOARD_SCHEMA = (
    "family string, candidates int, params string, train_rows bigint, validation_rows bigint,"
    " rmse double, mae double, r2 double, selected boolean, fit_seconds double"
)


@dataclass(frozen=True)
class _TunedModel:
    """A family's best model, with its validation metrics in the package."""

    package: ModelPackage
    candidates: int
    fit_seconds: float


def package_path(output_dir: str) -> str:
    """Return the path where the training job saves its model package."""
    return storage.join(output_dir, "package")


@contextmanager
def package_with_examples(
    training: DataFrame, setting: ModelConfig
) -> Iterator[tuple[ModelPackage, DataFrame]]:
    """Fit a package for one config and yield it with its examples, before any cache is released."""
    statistics = fit_features(training)
    if setting.family == LINEAR:
        examples_context = nullcontext(to_examples(statistics, training))
    else:
        examples_context = cached_examples(statistics, training)
    with examples_context as examples:
        model = fit_model(examples, setting)
        yield ModelPackage(
            statistics, model, setting.family, setting.describe()
        ), examples


def fit_package(training: DataFrame, setting: ModelConfig) -> ModelPackage:
    """Fit the feature statistics and a model for one config, without tuning."""
    with package_with_examples(training, setting) as (package, _):
        return package


def evaluate_package(package: ModelPackage, validation: DataFrame) -> ModelPackage:
    """Return a copy of the package with validation metrics for its clipped forecasts."""
    metrics = (
        package.score(validation)
        .agg(F.count("*").alias("n_rows"), *error_metrics())
        .first()
    )
    return replace(package, metrics=metrics.asDict())


def _prepare_training_data(training: DataFrame, folds: int) -> list:
    """Return the feature statistics and the training rows with their fold assignments."""
    tasks = [partial(fit_features, training), partial(with_folds, training, folds)]
    return run_concurrently(training.sparkSession, tasks)


def _tune(
    configs: Sequence[ModelConfig],
    grid: Grid,
    statistics: FeatureStatistics,
    examples: DataFrame,
    validation: DataFrame,
) -> list[_TunedModel]:
    """Return each family's best model. The families share scans, so they report one fit time."""
    candidate_counts = Counter(config.family for config in configs)
    start_time = time.perf_counter()
    is_boosted = configs[0].family not in (LINEAR, FOREST)
    cv_result = cross_validate(
        examples, configs, grid.folds, grid.fast_mode and is_boosted
    )
    best_configs = [cv_result.best(family) for family in candidate_counts]
    models = cv_result.refitted or fit_models(examples, best_configs)
    elapsed = time.perf_counter() - start_time

    def evaluate(config: ModelConfig) -> _TunedModel:
        package = ModelPackage(
            statistics,
            models[config],
            config.family,
            config.describe(),
            fast_mode=grid.fast_mode,
        )
        package = evaluate_package(package, validation)
        logger.info(
            "%s (%s), %.1f s: %s",
            config.family,
            package.params,
            elapsed,
            package.metrics,
        )
        return _TunedModel(package, candidate_counts[config.family], elapsed)

    return run_concurrently(
        examples.sparkSession, [partial(evaluate, c) for c in best_configs]
    )


def _tune_all_families(split: Split, grid: Grid) -> list[_TunedModel]:
    statistics, training_with_folds = _prepare_training_data(split.training, grid.folds)

    def try_tune(configs: Sequence[ModelConfig]) -> list[_TunedModel]:
        families = replace(grid, settings=configs).by_family()
        try:
            return _tune(configs, grid, statistics, examples, split.validation)
        except Exception as error:
            if is_cancellation(error):
                raise
            if len(families) == 1:
                logger.exception(
                    "Skipping the family %s, which failed to train", *families
                )
                return []
            logger.exception(
                "%s failed together; trying each alone", " and ".join(families)
            )
        return [
            model
            for family_configs in families.values()
            for model in try_tune(family_configs)
        ]

    with cached_examples(statistics, training_with_folds) as examples:
        tasks = [
            partial(try_tune, configs) for configs in group_by_fitter(grid.settings)
        ]
        return list(chain.from_iterable(run_concurrently(examples.sparkSession, tasks)))


def train(
    readings: DataFrame, grid: Grid, output_dir: str, trial: bool = False
) -> DataFrame:
    """Tune every family, save the model with the lowest validation RMSE and return the leaderboard.

    Writes ``package``, ``leaderboard`` and ``feature_importance`` to ``output_dir``. With ``trial``,
    uses fixed-size samples of the training and validation sets as a quick smoke test.
    """
    spark = readings.sparkSession
    split = split_by_day(readings.select("obs_id", *INPUT_COLUMNS, "demand"))
    if trial:
        training, validation, method = sample_trial_split(split)
        split = Split(
            storage.materialize(training), storage.materialize(validation), method
        )
    train_rows = split.training.count()
    if train_rows < grid.folds or split.validation.isEmpty():
        raise NoTrainingRows(
            "Training needs a reading for each fold and one to validate on"
        )

    tuned_models = _tune_all_families(split, grid)
    if not tuned_models:
        raise RuntimeError("Every model family failed to train; the log has the causes")
    best_model = min(tuned_models, key=lambda model: model.package.metrics["rmse"])
    best_model.package.save(package_path(output_dir))
    logger.info("Saved %s to %s", best_model.package.family, package_path(output_dir))

    leaderboard_rows = [
        (
            model.package.family,
            model.candidates,
            model.package.params,
            train_rows,
            *(model.package.metrics[name] for name in ("n_rows", "rmse", "mae", "r2")),
            model is best_model,
            model.fit_seconds,
        )
        for model in tuned_models
    ]
    reports = {
        "leaderboard": create_local_dataframe(
            spark, leaderboard_rows, _LEADERBOARD_SCHEMA
        ).coalesce(1),
        "feature_importance": importance_ranking(spark, best_model.package).coalesce(1),
    }
    return write_tables(reports, output_dir)["leaderboard"]


def grid_scores(training: DataFrame, grid: Grid) -> DataFrame:
    """Return the cross-validation errors of every config, flagging the best in each family."""
    statistics, training_with_folds = _prepare_training_data(training, grid.folds)
    groups = group_by_fitter(grid.settings)
    with cached_examples(statistics, training_with_folds) as examples:
        tasks = [
            partial(cross_validate, examples, configs, grid.folds) for configs in groups
        ]
        cv_results = run_concurrently(training.sparkSession, tasks)
    results_by_config = {
        config: result for result in cv_results for config in result.fold_errors
    }

    scores = []
    for candidate_no, config in enumerate(grid.settings, start=1):
        result = results_by_config[config]
        config_fields = (candidate_no, config.family, config.n_trees, config.max_depth)
        errors = (*result.fold_errors[config], result.mean_error(config))
        scores.append((*config_fields, *errors, config == result.best(config.family)))
    fold_columns = "".join(f"mse_fold{fold} double, " for fold in range(grid.folds))
    return create_local_dataframe(
        training.sparkSession,
        scores,
        "candidate_no int, family string, n_trees int, max_depth int,"
        f" {fold_columns}mean_mse double, is_best boolean",
    )
