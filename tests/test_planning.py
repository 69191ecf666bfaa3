"""Tests for the day-ahead forecast and the daily retraining backtest."""

import numpy as np
import pandas as pd
import pytest

from demandgrid.models import grids
from demandgrid.models.examples import to_examples
from demandgrid.models.training import fit_package
from demandgrid.plans.forecasting import day_ahead_forecast
from tests.support import make_dataframe, reading, write_data_dir


def test_day_ahead_forecast_uses_typical_road_attributes_and_partitions_by_day(
    spark, tmp_path
):
    rows = [
        reading(1, 0.3, geohash="U33DC0", lanes=10, time_of_day="8:0", weather="Rainy"),
        reading(
            2, 0.1, lanes=9, road_type="Highway", temperature=10.0, weather="Rainy"
        ),
        reading(3, lanes=None, day_no=47, landmarks="Yes"),
        reading(
            4, 0.0, geohash="u33dc1", road_type=None, time_of_day="?", temperature=12.0
        ),
        reading(5, geohash="no cell", day_no=49),
    ]
    data_dir = write_data_dir(tmp_path / "data", observations=rows)
    package_dir = tmp_path / "package"
    with pytest.raises(FileNotFoundError, match="Model package not found"):
        day_ahead_forecast(spark, data_dir, tmp_path, package_dir)
    package = fit_package(
        make_dataframe(spark, rows).where("day_no = 48"),
        grids.DEFAULT_CONFIGS[grids.LINEAR],
    )
    package.save(package_dir)
    for day in (50, 51, 50):
        forecast_df = day_ahead_forecast(spark, data_dir, tmp_path, package_dir, day)
    written_pdf = pd.read_parquet(tmp_path / "day_ahead")
    assert written_pdf.day_no.value_counts().to_dict() == {50: 192, 51: 192}

    shared_attrs = dict(day_no=50, temperature=12.0, weather="Rainy")
    scoring_rows = [
        reading(
            slot,
            time_of_day=f"{slot // 4}:{slot % 4 * 15}",
            **shared_attrs,
            **road_attrs,
        )
        for road_attrs in (dict(lanes=9), dict(geohash="u33dc1", road_type=None))
        for slot in range(96)
    ]
    expected_pdf = package.score(make_dataframe(spark, scoring_rows)).toPandas()
    expected_pdf = expected_pdf.rename(columns={"geohash": "cell", "obs_id": "slot"})
    bands = pd.cut(
        expected_pdf.forecast, [0, 0.05, 0.15, 2], False, ["low", "moderate", "high"]
    )
    expected_pdf = expected_pdf.assign(band=bands.astype(str))[forecast_df.columns]
    actual_pdf = forecast_df.orderBy("cell", "slot").toPandas()
    pd.testing.assert_frame_equal(actual_pdf, expected_pdf, check_dtype=False)
