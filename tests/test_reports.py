"""Tests for the output tables that jobs write in addition to their returned result."""

import pandas as pd
import pytest

from demandgrid.plans import analytics, maps, profiling, reports
from demandgrid.sources.tables import read_table
from tests.support import assert_same_rows, reading, write_data_dir


def test_exploration_report_writes_all_tables(spark, awkward_folder, tmp_path):
    reports.exploration_report(spark, awkward_folder, tmp_path)
    n_observations = read_table(spark, awkward_folder, "observations").count()
    row_counts = {
        table_dir.name: len(pd.read_parquet(table_dir))
        for table_dir in tmp_path.iterdir()
    }
    assert row_counts == {
        "column_profile": 21,
        "dataset_overview": 3,
        "first_readings": 3,
        "demand_summary": 1,
        "demand_histograms": 100,
        "demand_density": 400,
        "hourly_demand": 28,
        "demand_points": n_observations,
        "temperature_scatter_sample": n_observations,
        "demand_box_stats": 12,
        "lanes_mean_interval": 10,
        "correlation_matrix": 64,
    }


@pytest.mark.parametrize("tables", ["awkward_folder", "empty_folder"])
def test_shared_scan_sections_match_standalone_jobs(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    reports.exploration_report(spark, data_dir, tmp_path)
    summary_df = profiling.describe_numeric(spark, data_dir).where(
        "column_name = 'demand'"
    )
    standalone_results = {
        "dataset_overview": profiling.dataset_overview(spark, data_dir),
        "demand_summary": summary_df.drop("table_name"),
        "demand_histograms": analytics.demand_histograms(spark, data_dir),
        "demand_density": analytics.demand_density(spark, data_dir),
        "demand_box_stats": analytics.demand_box_stats(spark, data_dir),
        "hourly_demand": analytics.analytics_tables(spark, data_dir).where(
            "dimension = 'hour'"
        ),
    }
    for name, expected_df in standalone_results.items():
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), expected_df)


def test_audit_sorts_value_counts_descending_and_matches_pandas(
    spark, awkward_folder, tmp_path
):
    reports.scoring_data_audit(spark, awkward_folder, tmp_path)
    scoring_pdf = pd.read_parquet(f"{awkward_folder}/scoring_rows.parquet")
    audit = {
        table_dir.name: pd.read_parquet(table_dir) for table_dir in tmp_path.iterdir()
    }
    assert (
        audit["value_counts"]
        .groupby("column_name")
        .n_rows.is_monotonic_decreasing.all()
    )
    assert list(audit["first_rows"].row_id) == sorted(scoring_pdf.row_id)[:5]
    assert list(audit["missing_counts"].n_missing) == list(scoring_pdf.isna().sum())
    assert (
        audit["repeat_counts"].duplicate_rows.item() == scoring_pdf.duplicated().sum()
    )
    assert set(audit["numeric_summary"].column_name) == set(
        scoring_pdf.select_dtypes("number")
    )


def test_analytics_writes_four_dimension_partitions_and_temperature_trend(
    spark, awkward_folder, tmp_path
):
    analytics.analytics_tables(spark, awkward_folder, tmp_path)
    assert len(list(tmp_path.glob("mean_demand/dimension=*"))) == 4
    trend_df = spark.read.parquet(f"{tmp_path}/temperature_trend")
    assert_same_rows(trend_df, analytics.temperature_trend(spark, awkward_folder))


def test_hotspot_map_writes_one_point_per_observation(spark, tmp_path):
    rows = [reading(1, 0.5, geohash="0"), reading(2, 0.00005, geohash=None)]
    markers_df = maps.hotspot_map(
        spark, write_data_dir(tmp_path / "data", observations=rows), tmp_path
    )
    points_df = spark.read.parquet(f"{tmp_path}/heat_points")
    assert sorted(points_df.collect()) == [
        (-67.5, -157.5, 0.5),
        (12.9716, 77.5946, 0.00005),
    ]
    assert (
        markers_df.where("rank_no = 2").first().popup
        == "Geohash: nan<br>Demand: 0.0001"
    )


def test_domain_violations_list_invalid_columns_per_row(spark, tmp_path):
    rows = [reading(1), reading(2, lanes=None), reading(3, lanes=6, weather="Unknown")]
    profiling.domain_violations(
        spark, write_data_dir(tmp_path / "data", observations=rows), tmp_path
    )
    invalid_df = spark.read.parquet(f"{tmp_path}/invalid_observations")
    assert invalid_df.select("obs_id", "invalid_columns").collect() == [
        (3, "lanes,weather")
    ]
