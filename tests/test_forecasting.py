"""Test jobs that use a saved model package against reference forecasts computed row by row."""

import itertools
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors

from demandgrid.models import grids
from demandgrid.models.package import ModelPackage
from demandgrid.models.training import fit_package
from demandgrid.plans import forecasting, ingest_sql, live
from demandgrid.plans.common_sql import (
    IS_VALID_GEOHASH,
    band,
    cell_rows,
    filter_valid_cell_and_time,
)
from demandgrid.schema import FEATURE_COLUMNS
from demandgrid.settings import WEATHER_TYPES
from demandgrid.sources.submission import write_submission
from demandgrid.sources.tables import create_local_dataframe, read_table
from tests.support import assert_same_rows, get_data_dir, open_database


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture(
    scope="module", params=[grids.LINEAR, grids.FOREST, grids.BOOST_DEPTHWISE]
)
def package(request, spark, folder):
    training_df = read_table(spark, folder, "observations").where("day_no = 48")
    return fit_package(
        training_df, grids.ModelConfig(request.param, n_trees=3, max_depth=7)
    )


@pytest.fixture(scope="module")
def saved(package, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("package"))
    package.save(path)
    return path


def predict(model, features):
    if hasattr(model, "weights"):
        return model.base + np.dot(model.weights, features)
    if hasattr(model, "batches"):
        [batch] = model.batches
        return batch.open().predict(Vectors.dense(features))
    prediction = model.base
    for tree in model.trees:
        node = 0
        while tree["left"][node] != node:
            node = tree["left"][node] + (
                features[tree["feature"][node]] > tree["threshold"][node]
            )
        prediction += tree["value"][node]
    return prediction


def compute_expected_forecasts(spark, folder, package, table_name, **overrides):
    """Return a table's rows as a pandas DataFrame with model inputs and a clipped ``forecast``."""
    inputs_pdf = (
        package.inputs(read_table(spark, folder, table_name))
        .toPandas()
        .assign(**overrides)
    )
    predictions = [
        predict(package.model, row)
        for row in inputs_pdf[list(FEATURE_COLUMNS)].to_numpy()
    ]
    return inputs_pdf.assign(forecast=np.clip(predictions, 0, 1))


def query(folder, statement, scored_pdf):
    database = open_database(folder)
    database.register("scored", scored_pdf.drop(columns=["hour", "minute"]))
    return database.sql(statement).to_arrow_table()


def test_submission_matches_expected_forecasts(spark, folder, package, saved, tmp_path):
    for _ in range(2):
        result_df = forecasting.batch_score(spark, folder, tmp_path, saved)
    scored_pdf = compute_expected_forecasts(spark, folder, package, "scoring_rows")
    expected = query(
        folder, "SELECT row_id, forecast AS demand FROM scored", scored_pdf
    )
    assert_same_rows(result_df, expected)
    files = tmp_path.glob("submission/*.csv")
    written_pdf = pd.concat(
        pd.read_csv(file, float_precision="round_trip") for file in files
    )
    assert list(written_pdf) == ["Index", "demand"]
    assert sorted(zip(written_pdf.Index, written_pdf.demand)) == sorted(
        result_df.collect()
    )


def test_write_submission_logs_missing_forecasts(spark, tmp_path, caplog):
    df = create_local_dataframe(
        spark, [(1, 0.5), (2, None), (3, np.nan)], "row_id long, demand double"
    )
    write_submission(df, tmp_path)
    assert "2 rows of" in caplog.text


def test_batch_and_streaming_scenario_forecasts_match(spark, folder, package, saved):
    scored_pdf = compute_expected_forecasts(spark, folder, package, "scenario_requests")
    expected_sql = f"""
        SELECT DISTINCT request_id, {IS_VALID_GEOHASH} AS geohash_valid, latitude, longitude,
               forecast AS demand, {band("forecast")} AS band,
               '{package.family}' AS model_name, false AS is_fallback
        FROM scored
    """
    batch_df = forecasting.scenario_forecast(spark, folder, package=saved)
    assert_same_rows(batch_df, query(folder, expected_sql, scored_pdf))
    streamed_df = live.stream_scenario_forecast(spark, folder, package=saved).drop(
        "requested_at"
    )
    assert_same_rows(streamed_df, batch_df.select(streamed_df.columns))


@pytest.mark.parametrize(
    "damaged", ["package.json", "model/**/part*", "location_totals/part*"]
)
def test_corrupt_package_falls_back_to_rule_based_forecast(
    spark, folder, package, tmp_path, damaged
):
    package.save(tmp_path)
    for file in tmp_path.glob(f"*/{damaged}"):
        # Simulate file corruption with arbitrary bytes.
        file.write_bytes(b"not what was written")
    rule_df = forecasting.scenario_rule_forecast(spark, folder)
    result_df = forecasting.scenario_forecast(spark, folder, package=tmp_path)
    assert_same_rows(result_df.select(rule_df.columns), rule_df)


def test_save_overwrites_existing_package(spark, folder, package, tmp_path):
    with pytest.raises(FileNotFoundError, match="Model package not found"):
        forecasting.batch_score(spark, folder, package=tmp_path)
    package.save(tmp_path)
    replace(package, params="newer", metrics={"rmse": 0.5}).save(tmp_path)
    loaded = ModelPackage.load(spark, tmp_path)
    assert (loaded.params, loaded.metrics) == ("newer", {"rmse": 0.5})
    assert loaded.trained_at == package.trained_at
    assert loaded.model.importances(20) == package.model.importances(20)
    scoring_df = read_table(spark, folder, "scoring_rows")
    assert_same_rows(loaded.score(scoring_df), package.score(scoring_df))


def test_package_round_trip_preserves_forecasts(spark, awkward_folder):
    [report] = forecasting.model_package_roundtrip(spark, awkward_folder).collect()
    observations_pdf = pd.read_parquet(f"{awkward_folder}/observations.parquet")
    training_pdf = observations_pdf[observations_pdf.day_no == 48]
    assert report.feature_names == ",".join(FEATURE_COLUMNS) and report.fast_mode
    assert report.median_temperature == training_pdf.temperature.median()
    assert report.encoded_geohashes == training_pdf.geohash.nunique()
    assert report.stored_rmse == pytest.approx(report.reloaded_rmse, rel=1e-12)
    assert (report.rows_compared, report.changed_forecasts) == (
        (observations_pdf.day_no == 49).sum(),
        0,
    )


def test_hotspots_rank_cells_by_mean_forecast(spark, folder, package, saved):
    expected_sql = f"""
        SELECT day_no::INTEGER AS day_no, hour, row_number() OVER best AS rank_no, cell,
               count(*) AS n_rows, avg(forecast) AS mean_forecast, {band("avg(forecast)")} AS band
        FROM {filter_valid_cell_and_time("scored")} GROUP BY day_no, hour, cell
        WINDOW best AS (PARTITION BY day_no, hour ORDER BY round(avg(forecast), 9) DESC, cell)
        QUALIFY rank_no <= 20
    """
    assert_same_rows(
        forecasting.forecast_hotspots(spark, folder, saved),
        query(
            folder,
            expected_sql,
            compute_expected_forecasts(spark, folder, package, "scoring_rows"),
        ),
    )


def test_accuracy_is_grouped_by_seen_unseen_and_invalid_geohash(
    spark, folder, package, saved
):
    expected_sql = f"""
        SELECT CASE WHEN NOT {IS_VALID_GEOHASH} THEN 'invalid'
                    WHEN geohash IN (SELECT geohash FROM scored WHERE day_no = 48) THEN 'seen'
                    ELSE 'unseen' END AS location_kind,
               count(*) AS n_rows, avg(demand) AS mean_demand,
               sqrt(avg((demand - {package.statistics.mean_demand}) ** 2)) AS baseline_rmse,
               sqrt(avg((demand - forecast) ** 2)) AS model_rmse,
               avg(abs(demand - forecast)) AS model_mae
        FROM scored WHERE day_no = 49 GROUP BY 1
    """
    assert_same_rows(
        forecasting.unseen_cell_accuracy(spark, folder, saved),
        query(
            folder,
            expected_sql,
            compute_expected_forecasts(spark, folder, package, "observations"),
        ),
    )


def test_model_outperforms_mean_baseline_on_seen_locations(spark):
    accuracy_df = forecasting.unseen_cell_accuracy(spark, get_data_dir("sf0.01"))
    seen_metrics = accuracy_df.where("location_kind = 'seen'").first()
    assert seen_metrics.model_rmse < 0.85 * seen_metrics.baseline_rmse


def test_boosted_model_predicts_higher_demand_in_rain(spark):
    scenarios_pdf = forecasting.weather_what_if(
        spark, get_data_dir("sf0.01")
    ).toPandas()
    assert (
        scenarios_pdf.groupby("assumed_weather").change_from_sunny.mean()["Rainy"] > 0
    )


def test_importance_is_high_for_geohash_and_zero_for_constant_features(
    spark, folder, saved
):
    importance_pdf = forecasting.feature_importance(spark, folder, saved).toPandas()
    assert list(importance_pdf.rank_no) == list(range(1, 16))
    assert importance_pdf.importance.is_monotonic_decreasing
    assert "geohash_encoded" in list(importance_pdf.feature[:3])
    assert (
        importance_pdf[
            importance_pdf.feature.isin(["day_no", "is_weekend"])
        ].importance.sum()
        == 0
    )


def test_writes_one_submission_per_input_file(spark, folder, tmp_path, caplog):
    forecasts = forecasting.csv_to_submission(spark, folder, tmp_path)
    valid_rows = (
        open_database(folder).sql(ingest_sql.INGEST_SCORING_CSV).to_arrow_table()
    )
    keys = ["file_id", "line_no", "row_id"]
    assert_same_rows(forecasts.select(keys), valid_rows.select(keys))
    forecasts = forecasts.toPandas().sort_values("line_no")
    assert forecasts.demand.between(0, 1).all()

    line_counts = pd.read_parquet(
        f"{folder}/scoring_csv_lines.parquet"
    ).file_id.value_counts()
    assert line_counts.min() == 1 and "get only a header" in caplog.text
    assert len(list(tmp_path.glob("submission/file_id=*"))) == len(line_counts)
    for file_id in line_counts.index:
        files = sorted(tmp_path.glob(f"submission/file_id={file_id}/*.csv"))
        written_pdf = pd.concat(map(pd.read_csv, files))
        expected_pdf = forecasts[forecasts.file_id == file_id]
        assert list(written_pdf) == ["Index", "demand"]
        np.testing.assert_allclose(
            written_pdf.astype(float), expected_pdf[["row_id", "demand"]]
        )
