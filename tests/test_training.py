"""Tests for the training jobs, evaluated on the held-out day."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from demandgrid.models import grids, search
from demandgrid.models.examples import NoTrainingRows
from demandgrid.models.package import ModelPackage
from demandgrid.models.training import fit_package, package_path, train
from demandgrid.plans.preparation_sql import FEATURE_MATRIX
from demandgrid.schema import FEATURE_COLUMNS
from demandgrid.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_dataframe,
    open_database,
    reading,
)

LINEAR_ONLY = grids.Grid(grids.expand_grid(grids.LINEAR), folds=2, fast_mode=True)


def rmse(predictions):
    return np.sqrt(((predictions.forecast - predictions.demand) ** 2).mean())


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def days(folder):
    """Return training and validation features, the latter with in-memory linear model forecasts."""
    features_pdf = (
        open_database(folder).sql(FEATURE_MATRIX).df().astype(float).fillna(0)
    )
    train_pdf, val_pdf = (
        features_pdf[features_pdf.day_no == day].sort_values("obs_id")
        for day in (48, 49)
    )
    cols = list(FEATURE_COLUMNS)
    label_mean = train_pdf.demand.mean()
    feature_means = train_pdf[cols].mean()
    weights = np.linalg.lstsq(
        train_pdf[cols] - feature_means, train_pdf.demand - label_mean, rcond=1e-10
    )[0]
    return train_pdf, val_pdf.assign(
        forecast=(label_mean + (val_pdf[cols] - feature_means) @ weights).clip(0, 1)
    )


def test_all_configs_in_full_grid_train(spark, awkward_folder, tmp_path):
    """Train with 1% of the trees, which keeps all 194 configurations distinct."""
    configs = grids.FULL_GRID.settings
    reduced_configs = [
        replace(config, n_trees=config.n_trees and config.n_trees // 100)
        for config in configs
    ]
    df = read_table(spark, awkward_folder, "observations")
    leaderboard = train(
        df, replace(grids.FULL_GRID, settings=reduced_configs), tmp_path
    ).collect()
    assert [row.candidates for row in leaderboard] == [2, 12, 72, 108]
    assert not ModelPackage.load(spark, package_path(tmp_path)).fast_mode


@pytest.mark.parametrize("family", [grids.FOREST, grids.BOOST_LEAFWISE])
def test_models_are_independent_of_partitioning(spark, without_broadcasts, family):
    df = read_table(spark, get_data_dir("sf0.001"), "observations")
    config = grids.ModelConfig(family, n_trees=3, max_depth=4)
    package_a, package_b = (
        fit_package(input_df, config) for input_df in (df, df.repartition(5))
    )
    assert_same_rows(package_a.score(df), package_b.score(df))
    assert package_a.model.importances(20) == pytest.approx(
        package_b.model.importances(20)
    )


def test_trial_run_trains_on_samples(spark, folder, tmp_path):
    leaderboard = train(
        read_table(spark, folder, "observations"), LINEAR_ONLY, tmp_path, trial=True
    )
    assert leaderboard.select("train_rows", "validation_rows").collect() == [
        (10_000, 2_000)
    ]


def test_failing_model_family_is_skipped_unless_all_fail(
    spark, tmp_path, monkeypatch, caplog
):
    def raise_memory_error(examples, fits):
        raise MemoryError("no room")

    monkeypatch.setitem(search.FITTERS, grids.FOREST, raise_memory_error)
    df = make_dataframe(spark, [reading(n, n / 50, lanes=n % 5) for n in range(50)])
    linear = grids.DEFAULT_CONFIGS[grids.LINEAR]
    forest = grids.DEFAULT_CONFIGS[grids.FOREST]
    leaderboard = train(df, replace(LINEAR_ONLY, settings=(linear, forest)), tmp_path)
    assert leaderboard.select("family", "selected").collect() == [("linear", True)]
    assert "Skipping the family forest" in caplog.text

    with pytest.raises(RuntimeError, match="Every model family failed"):
        train(df, replace(LINEAR_ONLY, settings=(forest,)), tmp_path)
    with pytest.raises(NoTrainingRows):
        train(df.limit(0), LINEAR_ONLY, tmp_path)
    assert ModelPackage.load(spark, package_path(tmp_path)).family == "linear"
