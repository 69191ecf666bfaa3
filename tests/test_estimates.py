"""Tests that sketches, densities and confidence intervals match references within error bounds."""

import numpy as np
import pandas as pd
import pytest

from demandgrid.operators.bootstrap import bootstrap_mean_intervals
from demandgrid.operators.distribution import densities, histograms
from demandgrid.operators.sketches import distinct_estimates
from demandgrid.plans import analytics, profiling
from tests.support import (
    GEOHASH_ALPHABET,
    assert_same_rows,
    get_data_dir,
    make_dataframe,
    reading,
)


@pytest.fixture(params=["generated", "awkward"])
def folder(request, awkward_folder):
    return get_data_dir("sf0.01") if request.param == "generated" else awkward_folder


def table(data_dir, name="observations"):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def assert_near_quantile(values, estimate, quantile, rank_error):
    assert (values == estimate).any()
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def test_distinct_counts(spark, folder):
    tables = {name: table(folder, name) for name in ("observations", "scoring_rows")}
    estimates = profiling.approx_distinct_counts(spark, folder).collect()
    assert len(estimates) == 21
    for row in estimates:
        values = tables[row.table_name][row.column_name].dropna()
        assert row.n_values == len(values)
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.03)


def test_distinct_counts_are_independent_of_duplicates_and_partitioning(spark):
    base_df = spark.range(100_000, numPartitions=1)
    variants = (
        base_df,
        base_df.union(base_df),
        base_df.union(base_df).repartition(7),
        base_df.limit(0),
    )
    estimates = [distinct_estimates(df).first().approx_distinct for df in variants]
    assert estimates == [estimates[0]] * 3 + [0]


def test_daily_quantiles(spark, folder):
    readings_df = table(folder)
    estimates = profiling.approx_daily_quantiles(spark, folder).collect()
    assert len(estimates) == readings_df.day_no.nunique() * 2 * 5
    for row in estimates:
        values = readings_df[readings_df.day_no == row.day_no][row.column_name].dropna()
        assert row.n_values == len(values)
        assert_near_quantile(values, row.estimate, row.pct / 100, 0.001)


def test_cell_quantiles(spark, folder):
    readings_df = table(folder).assign(cell=lambda df: df.geohash.str.lower())
    valid_df = readings_df[
        readings_df.cell.str.fullmatch(f"[{GEOHASH_ALPHABET}]{{6}}", na=False)
    ]
    estimates = {
        row.cell: row
        for row in profiling.approx_cell_quantiles(spark, folder).collect()
    }
    assert set(estimates) == set(valid_df.cell)
    for cell, values in valid_df.groupby("cell").demand:
        assert estimates[cell].n_rows == len(values)
        for pct in (25, 50, 75, 95):
            assert_near_quantile(values, estimates[cell][f"p{pct}"], pct / 100, 0.01)


def test_frequent_values(spark, folder):
    df = table(folder, "scoring_rows").select_dtypes(object)
    expected = {
        (column, value, count)
        for column in df
        for value, count in df[column].value_counts().items()
        if count >= 0.0015 * len(df)
    }
    assert sorted(profiling.approx_frequent_values(spark, folder).collect()) == sorted(
        expected
    )


def assert_near_exact_density(curves, demand):
    for scale, values in (("plain", demand), ("log", np.log1p(demand))):
        curve = curves[curves.scale_name == scale].sort_values("point_no")
        x = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2)
        exact = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve.x, x, atol=1e-14)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.density, exact, atol=1e-4 * exact.max())


def test_densities(spark, folder):
    curves = analytics.demand_density(spark, folder).toPandas()
    assert_near_exact_density(curves, table(folder).demand.to_numpy())


def test_density_with_bandwidth_below_grid_spacing(spark):
    demand = np.append(
        0.4 + np.random.default_rng(5).random(20_000) / 5_000, [0.0, 1.0]
    )
    readings_df = make_dataframe(
        spark, [reading(i, value) for i, value in enumerate(demand)]
    )
    assert_near_exact_density(densities(readings_df).toPandas(), demand)


def test_constant_demand_has_a_widened_histogram_and_no_density(spark):
    readings_df = make_dataframe(spark, [reading(i, 0.1) for i in range(7)])
    assert densities(readings_df).count() == 0
    bins = (
        histograms(readings_df)
        .where("scale_name = 'plain'")
        .orderBy("bin_no")
        .collect()
    )
    assert (bins[0].bin_low, bins[-1].bin_high) == pytest.approx((-0.4, 0.6))
    assert bins[24].n_rows + bins[25].n_rows == 7


def test_bootstrap_intervals_match_normal_approximation(spark, folder):
    intervals = {
        row.lanes: row for row in analytics.lanes_mean_interval(spark, folder).collect()
    }
    groups = table(folder).groupby("lanes").demand
    assert len(intervals) == groups.ngroups
    for lanes, values in groups:
        actual = intervals[lanes]
        mean = values.mean()
        std_error = values.sem()
        assert (actual.n_rows, actual.mean_demand) == (len(values), pytest.approx(mean))
        assert values.min() <= actual.ci_low <= actual.ci_high <= values.max()
        if len(values) >= 100:
            expected = (mean - 1.96 * std_error, mean + 1.96 * std_error)
            assert (actual.ci_low, actual.ci_high) == pytest.approx(
                expected, abs=0.5 * std_error
            )


def test_bootstrap_intervals_are_accurate_for_large_skewed_group(spark):
    demand_expr = "IF(id % 3 = 0, 0.9D, pow(id / 600000, 3)) AS demand"
    readings_df = spark.range(600_000).selectExpr("1 AS lanes", demand_expr)
    mean, std_error = readings_df.selectExpr(
        "avg(demand)", "stddev(demand) / sqrt(count(*))"
    ).first()
    actual = bootstrap_mean_intervals(readings_df, "lanes").first()
    expected = (mean - 1.96 * std_error, mean + 1.96 * std_error)
    assert (actual.ci_low, actual.ci_high) == pytest.approx(
        expected, abs=0.3 * std_error
    )


def test_bootstrap_intervals_are_independent_of_partitioning(spark):
    rows = [reading(i, i % 50 / 70, lanes=i % 2) for i in range(400)]
    readings_df = make_dataframe(spark, [*rows, reading(999, 0.3, lanes=9)])
    intervals_df = bootstrap_mean_intervals(readings_df, "lanes")
    assert_same_rows(
        bootstrap_mean_intervals(readings_df.repartition(7), "lanes"), intervals_df
    )
    assert intervals_df.where("lanes = 9").first()[1:] == (1, 0.3, 0.3, 0.3)
