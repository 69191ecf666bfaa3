"""Feature statistics, their storage, and the plans that apply them."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor

from demandgrid.models.stages import Featurizer
from demandgrid.operators.features import (
    FeatureStatistics,
    fit_features,
    build_model_inputs,
)
from demandgrid.plans import preparation
from demandgrid.sources.tables import create_local_dataframe
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_dataframe,
    get_physical_plan,
    reading,
)


def test_geohash_target_encoding_is_case_sensitive(spark):
    demands = [("u33dc0", 0.2), ("u33dc0", 0.4), *[(None, 0.0)] * 4]
    statistics = fit_features(
        make_dataframe(spark, [reading(0, d, geohash=g) for g, d in demands])
    )
    df = make_dataframe(
        spark, [reading(i, geohash=g) for i, g in enumerate(["u33dc0", "U33DC0", None])]
    )
    seen_row, uppercase_row, null_row = (
        statistics.transform(df).orderBy("obs_id").collect()
    )
    assert seen_row.geohash_encoded == pytest.approx(1.6 / 12)
    assert (
        uppercase_row.geohash_encoded == null_row.geohash_encoded == pytest.approx(0.1)
    )
    assert uppercase_row.latitude == seen_row.latitude != null_row.latitude


def test_statistics_use_defaults_without_labels_or_temperatures(spark):
    statistics = fit_features(
        make_dataframe(spark, [reading(1, temperature=float("nan"))]).drop("demand")
    )
    assert (statistics.median_temperature, statistics.mean_demand) == (16.4, 0.0939)
    assert statistics.encoding().count() == 0


def test_loading_missing_statistics_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Feature statistics"):
        FeatureStatistics.load(spark, tmp_path)


def test_model_inputs_align_with_saved_feature_names(spark):
    features_df = create_local_dataframe(
        spark, [(1, None, 3.0)], "a int, b int, extra double"
    )
    aligned_df = features_df.select(
        build_model_inputs(features_df, ["b", "absent", "a"])
    )
    assert aligned_df.dtypes == [("b", "double"), ("absent", "double"), ("a", "double")]
    assert aligned_df.first() == (0.0, 0.0, 1.0)


def test_scoring_features_avoid_shuffles_and_python_udfs(spark):
    plan = get_physical_plan(
        preparation.scoring_features(spark, get_data_dir("sf0.001"))
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    assert "Python" not in plan


def test_temporal_split_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(preparation.temporal_split(spark, get_data_dir("sf0.001")))
    assert "EqualTo(day_no,48)" in plan
    assert "ReadSchema: struct<obs_id:bigint,day_no:int>" in plan


def test_featurizer_works_in_saved_spark_ml_pipeline(spark, tmp_path):
    df = make_dataframe(
        spark, [reading(i, i % 3 / 4, lanes=i % 3 or None) for i in range(30)]
    )
    stages = [Featurizer(), DecisionTreeRegressor(labelCol="demand")]
    Pipeline(stages=stages).fit(df).save(f"{tmp_path}/model")
    scored_df = PipelineModel.load(f"{tmp_path}/model").transform(df)
    assert_same_rows(
        scored_df.selectExpr("obs_id", "prediction AS demand"), df["obs_id", "demand"]
    )
