"""Test jobs on small inputs against hand-calculated results, independent of the reference SQL."""

import math
from datetime import UTC, datetime

import pytest

from demandgrid.plans.catalog import JOBS
from tests.support import (
    DEFAULT_INPUTS,
    reading,
    run_cases_concurrently,
    get_selected_cases,
    write_data_dir,
)

# Two adjacent geohash cells at the South Pole, and one distant cell.
A, B, FAR = "000000", "000001", "u33dc0"

OBSERVATIONS = [
    *[reading(1, 0.1, geohash=A, time_of_day="8:0", temperature=10.0)] * 2,
    reading(
        2,
        0.4,
        geohash=A,
        time_of_day="8:15",
        temperature=20.0,
        weather="Rainy",
        lanes=4,
    ),
    reading(3, 0.2, geohash=B, time_of_day="23:45", temperature=20.0, road_type=None),
    reading(4, 0.5, geohash=B, day_no=49, time_of_day="0:0", temperature=None),
    reading(5, 0.0, geohash=A, day_no=49, time_of_day="8:0", temperature=math.nan),
]
UNLABELLED = DEFAULT_INPUTS | {"day_no": 49}
SCORING_ROWS = [
    UNLABELLED
    | dict(row_id=1, geohash=A, time_of_day="0:15", temperature=None, weather=None),
    UNLABELLED | dict(row_id=2, geohash=FAR),
]
NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)
REQUEST = DEFAULT_INPUTS | dict(
    request_id=1, requested_at=NOON, time_of_day="20:45", weather="Foggy"
)
RUNS = [
    dict(run_id=run_id, model_name=f"m{run_id}", trained_at=NOON, fast_mode=True)
    for run_id in (1, 2, 3)
]

# After clipping, run 1 has errors of 0.5 and 0.1, and run 2 has an error of -0.1.
SUBMITTED_PREDICTIONS = [
    (4, 1, 1.5),
    (5, 1, 0.1),
    (5, 1, 0.1),
    (99, 1, 0.2),
    (4, 2, 0.4),
    (5, 2, math.nan),
]

# Job name -> (filter condition, selected columns, expected rows).
CASES = {
    "dataset_overview": (
        "true",
        "*",
        [
            ("both", 8, None, 1, 3),
            ("observations", 6, 11, 1, 2),
            ("scoring_rows", 2, 10, 0, 2),
        ],
    ),
    "missing_summary": (
        "table_name = 'observations'",
        "column_name, n_missing, missing_pct",
        [("road_type", 1, 100 / 6), ("temperature", 2, 100 / 3)],
    ),
    "duplicate_readings": ("true", "*", [(1, 1, A, 48, "8:0", 2, 1)]),
    "scoring_drift": (
        "column_name IN ('geohash', 'landmarks', 'weather')",
        "*",
        [("geohash", 0.5, 1, 1), ("landmarks", 0, 0, 0), ("weather", 0.5, 0, 0)],
    ),
    "analytics_tables": (
        "dimension = 'hour' OR was_null",
        "label, n_rows, mean_demand",
        [("0", 1, 0.5), ("23", 1, 0.2), ("8", 4, 0.15), ("Unknown", 1, 0.2)],
    ),
    "temperature_trend": ("true", "*", [(4, 0.02, -0.1, 2 / 3)]),
    "correlation_matrix": (
        "variable_a = 'temperature' AND variable_b IN ('demand', 'landmarks_encoded', 'lanes')",
        "variable_b, n_pairs, correlation",
        [
            ("demand", 4, (2 / 3) ** 0.5),
            ("landmarks_encoded", 4, None),
            ("lanes", 4, 3**-0.5),
        ],
    ),
    "weather_uplift": ("true", "*", [("Rainy", True, 1, 0.4, 0.2 / 3, 6)]),
    "heat_layer_by_zoom": (
        "zoom = 1",
        "*",
        [("0", 1, -67.5, -157.5, 6, 1.3, 1.3 / 6, 0.5)],
    ),
    "smoothed_heat_grid": (
        f"cell IN ('{A}', '000004', 'pbpbpb')",
        "*",
        [
            (A, 4, 2, 6, 1.3 / 6),
            ("000004", 0, 1, 2, 0.35),
            ("pbpbpb", 0, 2, 6, 1.3 / 6),
        ],
    ),
    "hourly_hotspot_cells": (
        "true",
        "hour, rank_no, cell, n_rows, mean_demand",
        [(0, 1, B, 1, 0.5), (8, 1, A, 4, 0.15), (23, 1, B, 1, 0.2)],
    ),
    "cell_rush_profile": (
        "true",
        "*",
        [(A, 4, 0.15, None, None, 8, 0.15), (B, 2, None, None, 0.35, 0, 0.5)],
    ),
    "high_demand_episodes": (
        "true",
        "*",
        [(A, 48, 33, 48, 33, 1, 0.4), (B, 48, 95, 49, 0, 2, 0.5)],
    ),
    "slot_coverage": (
        "day_no = 48",
        "*",
        [(A, 48, 3, 2, 62, 34), (B, 48, 1, 1, 95, 0)],
    ),
    "imputation_stats": ("true", "*", [(4, 15, "Street", "Sunny", 0.2)]),
    "impute_missing": (
        "true",
        "row_id, temperature, weather, n_filled",
        [(1, 15, "Unknown", 2), (2, 20, "Sunny", 0)],
    ),
    "factor_shares": (
        "true",
        "left(factor, 4), factor_share",
        [("Geoh", 0.4), ("Incl", 0.1), ("Lane", 0.15), ("Time", 0.35)],
    ),
    "forecast_sanity_check": (
        "true",
        "*",
        [
            (1, 4, 0, 1, 1, 1, 0, False),
            (2, 2, 1, 0, 0, 0, 0, True),
            (3, 0, 0, 0, 0, 0, 2, False),
        ],
    ),
    "forecast_leaderboard": (
        "true",
        "*",
        [(1, "m1", 2, 0.13**0.5, 0.3, -1.08, False), (2, "m2", 1, 0.1, 0.1, 0, True)],
    ),
    "forecast_error_by_segment": (
        "dimension = 'hour'",
        "run_id, label, rmse, shortfall, excess",
        [(1, "0", 0.5, 0, 0.5), (1, "8", 0.1, 0, 0.1), (2, "0", 0.1, 0.1, 0)],
    ),
    "forecast_worst_cells": (
        "run_id = 1",
        "*",
        [(1, 1, B, 1, 0.25, 25 / 26), (1, 2, A, 1, 0.01, 1 / 26)],
    ),
    "band_confusion": (
        "run_id = 1 AND forecast_band = 'moderate'",
        "actual_band, n_pairs, share_of_actual",
        [("high", 0, 0), ("low", 1, 1), ("moderate", 0, None)],
    ),
    # The rule baseline predicts 0.08 at midnight and 0.16 during rush hour.
    # The target encoding of both locations equals the training mean, 0.2.
    "baseline_metrics": (
        "true",
        "baseline, rmse * rmse, mae",
        [
            ("geohash_encoding", 0.065, 0.25),
            ("previous_day", 0.05, 0.2),
            ("rule", 0.101, 0.29),
            ("training_mean", 0.065, 0.25),
        ],
    ),
    "demand_surges": ("true", "*", [(B, 49, 0, 1, 0.5, 0, 0.2)]),
    "demand_history_features": (
        "true",
        "*",
        [
            ("observations", 1, None, None, None, None, None, None),
            ("observations", 2, 0.1, 1, 0.1, 0.1, None, None),
            ("observations", 3, None, None, None, None, None, None),
            ("observations", 4, 0.2, 1, 0.2, 0.2, None, None),
            ("observations", 5, 0.4, 95, None, 0.2, 0.1, None),
            ("scoring_rows", 1, 0.4, 64, None, 0.2, None, 0.35),
            ("scoring_rows", 2, None, None, None, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_data_dir(
        tmp_path_factory.mktemp("worked"),
        observations=OBSERVATIONS,
        scoring_rows=SCORING_ROWS,
        scenario_requests=[REQUEST] * 2,
        forecast_runs=RUNS,
        outside_forecasts=[
            dict(zip(("obs_id", "run_id", "raw_forecast"), r))
            for r in SUBMITTED_PREDICTIONS
        ],
    )

    def run(name):
        condition, columns, _ = CASES[name]
        return (
            JOBS[name](spark, data_dir)
            .filter(condition)
            .selectExpr(f"struct({columns})")
            .collect()
        )

    return run_cases_concurrently(run, get_selected_cases(request, test_job, "name"))


@pytest.mark.parametrize("name", CASES)
def test_job(results, name):
    actual = sorted(tuple(row[0]) for row in results[(name,)].result())
    assert actual == [pytest.approx(row) for row in CASES[name][2]]
