"""Test zones, nearest cells and clusters against brute-force results on edge-case layouts."""

import random

import numpy as np
import pytest

from demandgrid.operators import clusters
from demandgrid.operators.nearest import match_unseen_cells
from demandgrid.operators.zones import find_high_demand_zones
from demandgrid.plans import maps
from demandgrid.plans.common_sql import filter_valid_cell_and_time
from demandgrid.sources.tables import create_local_dataframe
from tests.support import cell_at, get_data_dir, make_dataframe, open_database, reading

GRID_SIZE = 2**15


def make_readings_at_cells(spark, coords, demand=0.5):
    return make_dataframe(
        spark, [reading(0, demand, geohash=cell_at(*coord)) for coord in coords]
    )


def flood_fill(coords):
    zone_by_cell, unvisited = {}, set(coords)
    while unvisited:
        zone = [unvisited.pop()]
        for x, y in zone:
            neighbours = {
                ((x + dx) % GRID_SIZE, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbours
            zone += neighbours
        cells = [cell_at(*coord) for coord in zone]
        zone_by_cell |= dict.fromkeys(cells, (min(cells), len(cells)))
    return zone_by_cell


def test_zones_match_flood_fill(spark):
    rng = random.Random(6)
    patches = {
        ((x + dx) % GRID_SIZE, y + dy)
        for x, y in ((0, 4096), (4096, 8192), (256, 20), (700, GRID_SIZE - 20))
        for dx in range(-20, 20)
        for dy in range(-20, 20)
        if rng.random() < 0.4
    }
    # A chain of cells with one gap that zigzags along a tile boundary and wraps at the antimeridian.
    corridor = {(x, GRID_SIZE // 2 - x % 2) for x in range(GRID_SIZE) if x != 1000}
    coords = patches | corridor
    zones = find_high_demand_zones(make_readings_at_cells(spark, coords)).collect()
    assert {row.cell: (row.zone_id, row.zone_cells) for row in zones} == flood_fill(
        coords
    )


def test_nearest_cells_match_brute_force_search(spark):
    rng = np.random.default_rng(7)
    lattice = [(16_380 + 4 * i, 16_370 + 8 * j) for i in range(6) for j in range(6)]
    angles = np.linspace(0, 2 * np.pi, 300)
    ring = [
        (int(5_000 + 500 * np.cos(a)), int(9_000 + 1_000 * np.sin(a))) for a in angles
    ]
    known = {*lattice, *ring, *map(tuple, rng.integers(GRID_SIZE, size=(200, 2)))}
    queries = {(5_000, 9_000), *map(tuple, rng.integers(GRID_SIZE, size=(300, 2)))}
    queries |= {(16_375 + i, 16_365 + j) for i in range(30) for j in range(30)}

    sorted_known = np.array(sorted(known, key=lambda coord: cell_at(*coord)))
    expected = {}
    for coord in queries - known:
        distances = np.sqrt(
            (((sorted_known - coord) * (360 / GRID_SIZE, 180 / GRID_SIZE)) ** 2).sum(
                axis=1
            )
        )
        expected[cell_at(*coord)] = (
            cell_at(*sorted_known[distances.argmin()]),
            distances.min(),
        )

    actual = match_unseen_cells(
        make_readings_at_cells(spark, known), make_readings_at_cells(spark, queries)
    ).collect()
    assert {
        row.cell: (row.nearest_cell, row.distance_degrees) for row in actual
    } == expected


def test_clusters_are_compact_with_correct_centroid_distances(spark):
    data_dir = get_data_dir("sf0.01")
    observations = (
        open_database(data_dir)
        .sql(f"FROM {filter_valid_cell_and_time('observations')}")
        .df()
    )
    hourly = observations.pivot_table("demand", "cell", "hour")
    profiles = hourly.div(observations.groupby("cell").demand.mean(), axis=0).fillna(1)

    actual = (
        maps.cell_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("cell")
        .sort_index()
    )
    assert list(actual.index) == list(profiles.index)
    assert list(actual.cluster_no.unique()) == [0, 1, 2, 3]
    centroids = profiles.groupby(actual.cluster_no).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(actual)), actual.cluster_no]
    np.testing.assert_allclose(actual.squared_distance, assigned_distances)
    assert (distances.argmin(axis=1) == actual.cluster_no).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.85 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("shapes", [0, 1, 3, 4])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, shapes):
    rows = [
        reading(0, demand, geohash=cell_at(shape, copy), time_of_day=f"{hour}:0")
        for shape in range(shapes)
        for copy in range(3)
        for hour, demand in ((shape, 0.75), (23, 0.25))
    ]
    rows.append(reading(0, 0.0, geohash=cell_at(99, 99)))
    actual = clusters.cluster_profiles(
        clusters.daily_profiles(make_dataframe(spark, rows))
    ).collect()
    assert sorted(row.cluster_no for row in actual) == sorted([*range(shapes)] * 3)
    assert all(row.squared_distance == 0 for row in actual)


def test_empty_cluster_is_assigned_farthest_profile(spark):
    rows = [
        (cell, [level] * 24, 0)
        for cell, level in zip("abcde", (1.0, 1.0, 1.1, 2.0, 9.0))
    ]
    assignments_df = create_local_dataframe(
        spark, rows, "cell string, profile array<double>, group int"
    )
    reassigned = (
        clusters.fill_empty_clusters(assignments_df, 3).orderBy("cell").collect()
    )
    assert [row.group for row in reassigned] == [0, 0, 0, 2, 1]
