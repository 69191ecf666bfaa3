"""Tests for history features at tile boundaries, the antimeridian and the poles."""

import random

from demandgrid.operators import history
from demandgrid.plans.preparation import demand_history_features
from demandgrid.plans.preparation_sql import DEMAND_HISTORY_FEATURES
from tests.support import (
    assert_same_rows,
    cell_at,
    make_dataframe,
    open_database,
    get_physical_plan,
    reading,
    write_data_dir,
)

GRID_SIZE = 2**15


def test_neighbours_are_counted_once_at_tile_and_grid_boundaries(spark, tmp_path):
    rng = random.Random(0)
    boundary_coords = [0, 1, 14, 15, 16, 17, GRID_SIZE - 2, GRID_SIZE - 1]
    rows = [
        reading(
            obs_id,
            rng.random(),
            geohash=cell_at(rng.choice(boundary_coords), rng.choice(boundary_coords)),
            day_no=rng.choice([48, 49]),
            time_of_day=f"{rng.choice([0, 23])}:{rng.randrange(60)}",
        )
        for obs_id in range(900)
    ]
    scoring_rows = [row | {"row_id": row["obs_id"]} for row in rows[600:]]
    data_dir = write_data_dir(
        tmp_path, observations=rows[:600] + rows[:50], scoring_rows=scoring_rows
    )
    expected = open_database(data_dir).sql(DEMAND_HISTORY_FEATURES).to_arrow_table()
    assert_same_rows(demand_history_features(spark, data_dir), expected)


def test_totals_are_exploded_to_neighbours_after_last_shuffle(spark):
    df = make_dataframe(spark, [reading(1), reading(2)])
    plan = get_physical_plan(
        history._build_cell_timelines(df, history._with_cell_time_keys(df))
    )
    assert plan.index("Generate inline") < plan.index("Exchange")
