"""Test column expressions against hand-checked values and Python reference implementations."""

import csv
import io
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from demandgrid.functions import clock, csv_text, geohash
from demandgrid.functions.demand import band, clip, rule_demand
from demandgrid.operators.grid import (
    with_centroid,
    with_grid_position,
    with_centroid_or_default,
)
from demandgrid.sources.tables import create_local_dataframe
from tests.support import GEOHASH_ALPHABET, cell_at, make_dataframe, reading


def evaluate_expression(spark, build_expr, values, data_type="string"):
    df = create_local_dataframe(spark, zip(values), f"value {data_type}").select(
        build_expr(F.col("value"))
    )
    return [row[0] for row in df.collect()]


def decode_exact_centre(geohash_str):
    bits = "".join(
        f"{GEOHASH_ALPHABET.index(char):05b}" for char in geohash_str.lower()
    )
    x, y = (
        Fraction(int(axis + "1", 2), 2 ** (len(axis) + 1))
        for axis in (bits[::2], bits[1::2])
    )
    return float(y * 180 - 90), float(x * 360 - 180)


def test_time_parsing_defaults_both_hour_and_minute_on_invalid_input(spark):
    valid_times = {
        "0:0": [0, 0],
        "13:45:59": [13, 45],
        " +8 :\t-7\n": [8, -7],
        "99:99": [99, 99],
    }
    invalid_times = [None, "", "13", "13:x", "x:10", "8.5:0", "1234567890:0"]
    parsed = evaluate_expression(
        spark,
        lambda _: F.array(
            clock.extract_hour("value", 12), clock.extract_minute("value", 0)
        ),
        [*valid_times, *invalid_times],
    )
    assert parsed == [*valid_times.values()] + [[12, 0]] * len(invalid_times)


def test_rush_hour_bounds_are_inclusive(spark):
    flags = evaluate_expression(spark, clock.is_rush_hour, range(24), "int")
    assert [hour for hour in range(24) if flags[hour]] == [8, 9, 10, 11, 17, 18, 19, 20]


def test_centroids_match_exact_decoding_for_any_geohash_length(spark):
    rng = random.Random(1)
    lengths = [*range(1, 40), 2800] * 10
    geohashes = [
        "".join(rng.choices(GEOHASH_ALPHABET + "BZ", k=length)) for length in lengths
    ]
    for row in with_centroid(
        create_local_dataframe(spark, zip(geohashes), "geohash string")
    ).collect():
        tolerance = 0 if len(row.geohash) <= 12 else 1e-13
        expected = pytest.approx(decode_exact_centre(row.geohash), rel=0, abs=tolerance)
        assert (row.latitude, row.longitude) == expected


def test_invalid_geohashes_get_null_or_default_centroid(spark):
    invalid_df = create_local_dataframe(
        spark, zip([None, "", "ai!", " u33dc0", "u33dc0\n"]), "geohash string"
    )
    assert {row[1:] for row in with_centroid(invalid_df).collect()} == {(None, None)}
    assert {row[1:] for row in with_centroid_or_default(invalid_df).collect()} == {
        (12.9716, 77.5946)
    }


def test_grid_position_and_cell_encoding_round_trip(spark):
    rng = random.Random(2)
    positions = [(rng.randrange(2**15), rng.randrange(2**15)) for _ in range(99)]
    positions += [(0, 0), (32767, 32767)]
    cells_df = with_grid_position(
        create_local_dataframe(spark, [[cell_at(*p)] for p in positions], "cell string")
    )
    rows = cells_df.withColumn(
        "name", geohash.encode_cell(F.col("x"), F.col("y"))
    ).collect()
    assert [(row.x, row.y) for row in rows] == positions
    assert all(row.name == row.cell for row in rows)


def test_demand_is_clipped_and_band_lower_bounds_are_inclusive(spark):
    values = [-1.0, 0.049, 0.05, 0.149, 0.15, 7.0]
    assert evaluate_expression(spark, clip, values, "double") == [
        0.0,
        *values[1:-1],
        1.0,
    ]
    assert (
        evaluate_expression(spark, band, values, "double")
        == ["low"] * 2 + ["moderate"] * 2 + ["high"] * 2
    )


def test_rule_demand_has_no_rounding_error(spark):
    high_demand_conditions = {
        "weather": "Rainy",
        "time_of_day": "8:0",
        "landmarks": "Yes",
    }
    rows = [
        reading(1, road_type="Highway", lanes=3, **high_demand_conditions),
        reading(2, road_type="Street", lanes=None),
        reading(3, road_type="highway", lanes=8, time_of_day="bad"),
    ]
    scored_rows = (
        make_dataframe(spark, rows).select(rule_demand(), band(rule_demand())).collect()
    )
    assert scored_rows == [(0.255, "high"), (0.05, "moderate"), (0.15, "high")]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_fields_round_trip_through_stdlib_csv_writer(spark, quoting):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a ,"\\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['",' * 200_000, *["x"] * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)

    def parse_fields(line):
        return F.transform(csv_text.split_fields(line), csv_text.unquote)

    assert (
        evaluate_expression(spark, parse_fields, buffer.getvalue().splitlines())
        == records
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic malformed CSV lines.
    assert (
        evaluate_expression(
            spark, csv_text.split_fields, ['a"b,c', '"a,b', '"a"b,c', 'a, "b"']
        )
        == [None] * 4
    )


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            IntegerType(),
            {" +7 ": 7, "7.0": 7, "-007": -7},
            ["7.00", "7.", "1e2", "2147483648"],
        ),
        (
            DoubleType(),
            {".5": 0.5, "5.": 5, " -1E-1": -0.1},
            ["1e999", "inf", "1d", "0x1p3", "."],
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, kind, good, bad):
    parsed = evaluate_expression(
        spark, lambda text: csv_text.parse_number(text, kind), [*good, *bad]
    )
    assert parsed == [*good.values()] + [None] * len(bad)
