"""Test each model family against a reference implementation."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import StorageLevel, TaskContext
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from demandgrid.models import boosting, forest, grids
from demandgrid.models.boosting import fit_boosted
from demandgrid.models.examples import NoTrainingRows
from demandgrid.models.forest import ForestModel, fit_forests
from demandgrid.models.grids import Fit, ModelConfig
from demandgrid.models.linear import fit_linear
from demandgrid.models.search import cross_validate, fit_model, group_by_fitter
from demandgrid.models.trees import is_leaf, leaf_of
from demandgrid.schema import FEATURE_COLUMNS
from tests.support import get_physical_plan

DEPTHWISE = ModelConfig(grids.BOOST_DEPTHWISE, n_trees=4, max_depth=3, rate=0.5)
LEAFWISE = ModelConfig(
    grids.BOOST_LEAFWISE, n_trees=3, max_depth=4, rate=0.5, max_leaves=6
)


def sample(n_rows=900):
    """Return a feature matrix of shape (n_features, n_rows) and demand labels.

    Feature cardinality is low enough for each distinct value to get its own bin.
    """
    rng = np.random.default_rng(8)
    features = rng.integers(8, size=(len(FEATURE_COLUMNS), n_rows)).astype(float)
    features[0], features[5] = 48.1, features[3] + 2 * features[4]
    demand = (
        features[1] * features[2] / 90 + (features[7] > 4) / 5 + rng.random(n_rows) / 9
    )
    return features, demand


def make_training_df(spark, features, demand):
    ids = np.arange(len(demand))
    columns = {
        "obs_id": ids,
        "fold": ids % 2,
        "demand": demand,
        **dict(zip(FEATURE_COLUMNS, features)),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3, "obs_id")


def forecasts(df, model):
    scored_df = model.with_forecast(
        df, [F.col(name) for name in FEATURE_COLUMNS], "forecast"
    )
    return np.array(
        [value for _, value in sorted(scored_df.select("obs_id", "forecast").collect())]
    )


@pytest.mark.parametrize("n_rows", [1, 6, 900])
def test_least_squares_returns_minimum_norm_solution(spark, n_rows):
    features, demand = sample(n_rows)
    fits = [
        Fit(ModelConfig(grids.LINEAR, intercept=fit_intercept))
        for fit_intercept in (True, False)
    ]
    intercept_model, no_intercept_model = fit_linear(
        make_training_df(spark, features, demand), fits
    )

    centred_features = np.round(features.T - features.mean(axis=1), 11)
    weights = np.linalg.lstsq(centred_features, demand - demand.mean(), rcond=1e-9)[0]
    np.testing.assert_allclose(intercept_model.weights, weights, atol=1e-9)
    assert intercept_model.base == pytest.approx(
        demand.mean() - features.mean(axis=1) @ weights
    )
    assert intercept_model.weights[0] == no_intercept_model.base == 0
    weights = np.linalg.lstsq(features.T, demand, rcond=1e-9)[0]
    np.testing.assert_allclose(no_intercept_model.weights, weights, atol=1e-9)


def test_least_squares_is_stable_with_poorly_scaled_features(spark):
    features, _ = sample()
    features[3, 0] = 999_999_999
    features[5], features[6] = features[3] + features[4] / 60, features[6] * 1e-7
    demand = 0.1 + features[4] / 100 + features[6] * 1e5
    training_df = make_training_df(spark, features, demand)
    model = fit_model(training_df, grids.DEFAULT_CONFIGS[grids.LINEAR])
    np.testing.assert_allclose(forecasts(training_df, model), demand, atol=1e-8)


def test_numerically_zero_feature_gets_zero_weight(spark):
    features, demand = sample()
    features[6] = np.sin(np.pi * (features[7] > 4))
    model = fit_model(
        make_training_df(spark, features, demand), grids.DEFAULT_CONFIGS[grids.LINEAR]
    )
    assert model.weights[6] == 0


def fit_reference_tree(features, residual, max_depth, max_leaves, min_leaf_rows):
    """Grow a tree best-first with exhaustive split search and return each row's leaf mean."""

    def squared_error(indices):
        return residual[indices].var() * len(indices)

    def iter_splits(indices):
        for values in features[:, indices]:
            for threshold in np.unique(values):
                children = indices[values <= threshold], indices[values > threshold]
                if min(map(len, children)) >= min_leaf_rows:
                    yield squared_error(indices) - sum(
                        map(squared_error, children)
                    ), children

    leaves = [(0, np.arange(len(residual)))]
    while len(leaves) < max_leaves:
        candidates = [
            (gain, leaf_index, children)
            for leaf_index, (depth, indices) in enumerate(leaves)
            if depth < max_depth
            for gain, children in iter_splits(indices)
        ]
        _, leaf_index, children = max(candidates, key=lambda candidate: candidate[0])
        depth, _ = leaves.pop(leaf_index)
        leaves += [(depth + 1, child) for child in children]
    leaf_means = np.zeros(len(residual))
    for _, indices in leaves:
        leaf_means[indices] = residual[indices].mean()
    return leaf_means


@pytest.mark.parametrize(
    ("setting", "leaves", "fewest"), [(DEPTHWISE, 8, 1), (LEAFWISE, 6, 20)]
)
def test_boosting_matches_reference_implementation(spark, setting, leaves, fewest):
    features, demand = sample()
    expected = np.full(len(demand), demand.mean())
    for _ in range(setting.n_trees):
        expected += setting.rate * fit_reference_tree(
            features, demand - expected, setting.max_depth, leaves, fewest
        )
    training_df = make_training_df(spark, features, demand)
    model = fit_model(training_df, setting)
    np.testing.assert_allclose(forecasts(training_df, model), expected)


@pytest.mark.parametrize(
    ("setting", "leaves", "fewest"), [(DEPTHWISE, 8, 1), (LEAFWISE, 6, 20)]
)
def test_each_tree_fits_residuals_of_previous_trees(spark, setting, leaves, fewest):
    features, demand = sample()
    fit = Fit(replace(setting, n_trees=12, rate=0.1))
    [model] = fit_boosted(make_training_df(spark, features, demand), [fit])
    assert len(model.trees) == 12

    residual = ref_residual = demand - model.base
    for tree in model.trees:
        assert (
            is_leaf(tree).sum() == leaves and tree["depth"].max() <= setting.max_depth
        )
        leaf_ids = leaf_of(tree, features)
        for leaf in np.flatnonzero(is_leaf(tree)):
            assert tree["value"][leaf] == pytest.approx(
                0.1 * residual[leaf_ids == leaf].mean()
            )
        residual = residual - tree["value"][leaf_ids]
        ref_residual = ref_residual - 0.1 * fit_reference_tree(
            features, ref_residual, setting.max_depth, leaves, fewest
        )
    np.testing.assert_allclose(residual, ref_residual, atol=1e-12)


def test_batched_boosting_fits_match_individual_fits(spark):
    features, demand = sample()
    training_df = make_training_df(spark, features, demand)
    subsampled_config = replace(DEPTHWISE, row_share=0.8, feature_share=0.5)
    two_tree_config = replace(DEPTHWISE, n_trees=2)
    fits = [
        Fit(DEPTHWISE, 0),
        Fit(two_tree_config, 0),
        Fit(LEAFWISE, 1),
        Fit(subsampled_config),
    ]
    batched_models = fit_boosted(training_df, fits)
    for fit, model in zip(fits, batched_models):
        [individual_model] = fit_boosted(training_df, [fit])
        np.testing.assert_allclose(
            list(model.stages(features)), list(individual_model.stages(features))
        )

    assert {tree["rows"][0] for tree in batched_models[0].trees} == {450}
    sample_sizes = [tree["rows"][0] for tree in batched_models[3].trees]
    assert len(set(sample_sizes)) > 1 and all(
        670 < n_rows < 770 for n_rows in sample_sizes
    )


def test_boosting_recovers_from_task_failures_and_cache_eviction(spark, monkeypatch):
    features, demand = sample()
    training_df = make_training_df(spark, features, demand)
    fit = Fit(replace(DEPTHWISE, n_trees=9))
    [baseline_model] = fit_boosted(training_df, [fit])
    original_make_pass = boosting._make_pass

    def fail_once(block):
        task = TaskContext.get()
        if task.partitionId() == 1 and task.attemptNumber() == 0:
            raise OSError("lost")
        return block

    def make_pass_with_faults(blocks, *args):
        original_make_pass(blocks.map(fail_once), *args)
        blocks.unpersist(blocking=True).persist(StorageLevel.MEMORY_AND_DISK)

    monkeypatch.setattr(boosting, "_make_pass", make_pass_with_faults)
    threshold_overrides = {
        "_SETTLE_EVERY": 2,
        "_CHECKPOINT_EVERY": 4,
        "_FAN_IN": 2,
        "_REDUCER_BYTES": 1,
    }
    for name, value in threshold_overrides.items():
        monkeypatch.setattr(boosting, name, value)
    [model] = fit_boosted(training_df, [fit])
    np.testing.assert_allclose(
        list(model.stages(features)), list(baseline_model.stages(features))
    )


def test_forests_match_spark_ml_and_avoid_python_udfs(spark):
    training_df = make_training_df(spark, *sample())
    shallow_config, deep_config = (
        ModelConfig(grids.FOREST, n_trees=3, max_depth=depth) for depth in (2, 5)
    )
    coarse_config = replace(deep_config, n_trees=2, min_split_rows=200)
    *models, coarse_model = fit_forests(
        training_df, [Fit(shallow_config), Fit(deep_config), Fit(coarse_config)]
    )

    vectors_df = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(training_df)
    estimator = RandomForestRegressor(
        labelCol="demand", numTrees=3, maxBins=64, featureSubsetStrategy="all", seed=42
    )
    for depth, model in zip((2, 5), models):
        scored_df = estimator.setMaxDepth(depth).fit(vectors_df).transform(vectors_df)
        expected = [
            value
            for _, value in sorted(scored_df.select("obs_id", "prediction").collect())
        ]
        np.testing.assert_allclose(forecasts(training_df, model), expected)
        feature_cols = list(map(F.col, FEATURE_COLUMNS))
        assert "Python" not in get_physical_plan(
            model.with_forecast(training_df, feature_cols, "forecast")
        )
    # About 900 rows with at least 100 per leaf give at most nine leaves (17 nodes).
    assert all(
        3 <= tree.numNodes <= 17 for tree in coarse_model.batches[0].open().trees
    )

    importances = np.array(models[1].importances(len(FEATURE_COLUMNS)))
    assert importances.sum() == pytest.approx(1) and importances[0] == 0
    assert set(importances.argsort()[-3:]) == {1, 2, 7}


def test_cross_validation_derives_shallow_forests_by_truncation(spark, monkeypatch):
    training_df = make_training_df(spark, *sample())
    trained_depths = []
    original_grow_batch = forest._grow_batch

    def grow_batch_spy(vectors_df, config, *args):
        trained_depths.append(config.max_depth)
        return original_grow_batch(vectors_df, config, *args)

    monkeypatch.setattr(forest, "_grow_batch", grow_batch_spy)
    configs = grids.expand_grid(grids.FOREST, max_depth=(2, 4), n_trees=(2, 4))
    fits = [Fit(config, 0) for config in configs]
    batched_models = fit_forests(training_df, fits)
    assert trained_depths == [4, 4]
    for truncated_model, shallow_model in zip(
        batched_models, fit_forests(training_df, fits[:2])
    ):
        np.testing.assert_allclose(
            forecasts(training_df, truncated_model),
            forecasts(training_df, shallow_model),
        )


def test_large_forests_spill_to_storage_and_all_configs_are_scored(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(forest, "_NODES_PER_FIT", 1)
    monkeypatch.setattr(forest, "_BATCHES_PER_SCAN", 2)
    features, demand = sample(60)
    training_df = make_training_df(spark, features, demand).persist()
    configs = grids.FULL_GRID.by_family()[grids.FOREST]
    configs = [replace(config, n_trees=config.n_trees // 66) for config in configs]
    errors = cross_validate(training_df, configs, folds=2).fold_errors
    assert len(errors) == 12 and all(
        0 < e < 4 * demand.var() for e in sum(errors.values(), [])
    )

    model = fit_model(training_df, configs[-2])
    assert [type(batch.source) for batch in model.batches] == [str] * 3
    batch_forecasts = [
        forecasts(training_df, replace(model, batches=[batch]))
        for batch in model.batches
    ]
    assert len({tuple(values) for values in batch_forecasts}) == 3
    reloaded_model = ForestModel.read(tmp_path, **model.write(tmp_path))
    np.testing.assert_allclose(
        forecasts(training_df, reloaded_model), np.mean(batch_forecasts, axis=0)
    )
    training_df.unpersist()


@pytest.mark.parametrize("family", grids.DEFAULT_CONFIGS)
def test_single_row_fits_constant_model_and_empty_input_raises(spark, family):
    features, demand = sample(1)
    training_df = make_training_df(spark, features, demand)
    config = ModelConfig(family, n_trees=2, max_depth=2)
    assert forecasts(training_df, fit_model(training_df, config)) == pytest.approx(
        demand
    )
    with pytest.raises(NoTrainingRows):
        fit_model(training_df.filter("obs_id < 0"), config)


def test_cross_validation_reports_out_of_fold_errors(spark):
    features, demand = sample()
    config = ModelConfig(grids.LINEAR, intercept=False)
    cv_result = cross_validate(
        make_training_df(spark, features, demand), [config], folds=2
    )
    for fold, error in enumerate(cv_result.fold_errors[config]):
        val_idx = slice(fold, None, 2)
        train_idx = slice(1 - fold, None, 2)
        weights = np.linalg.lstsq(features.T[train_idx], demand[train_idx], rcond=1e-9)[
            0
        ]
        assert error == pytest.approx(
            ((features.T[val_idx] @ weights - demand[val_idx]) ** 2).mean()
        )


def test_hyperparameter_grids_have_expected_sizes():
    sizes = {
        name: [*map(len, grid.by_family().values())]
        for name, grid in grids.GRIDS.items()
    }
    assert sizes == {"small": [1, 4, 4, 4], "full": [2, 12, 72, 108]}
    assert len(set(grids.FULL_GRID.settings)) == 194
    assert list(map(len, group_by_fitter(grids.FULL_GRID.settings))) == [2, 12, 180]
