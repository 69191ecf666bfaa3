"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from demandgrid.schema import TABLE_SCHEMAS

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

CSV_HEADER = (
    "Index,geohash,day,timestamp,RoadType,NumberofLanes,LargeVehicles,Landmarks,Temperature,"
    "Weather,demand"
)

DEFAULT_INPUTS = {
    "geohash": "u33dc0",
    "day_no": 48,
    "time_of_day": "13:45",
    "road_type": "Street",
    "lanes": 2,
    "large_vehicles": "Allowed",
    "landmarks": "No",
    "temperature": 20.0,
    "weather": "Sunny",
}


def get_data_dir(scale: str) -> str:
    """Return the directory of generated tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reading(obs_id: int, demand: float = 0.1, **inputs) -> dict:
    """Build a labelled reading, with ``inputs`` overriding ``DEFAULT_INPUTS``."""
    return {"obs_id": obs_id, **DEFAULT_INPUTS, **inputs, "demand": demand}


def csv_line(index: int | str) -> str:
    """Return a sample CSV data line matching ``CSV_HEADER``."""
    return f"{index},u33dc0,48,8:0,Street,2,Allowed,No,20.5,Sunny,0.25"


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the named table's schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], name: str = "observations"
) -> DataFrame:
    """Build a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return conn


def run_cases_concurrently(
    run_case: Callable, cases: Iterable[tuple]
) -> dict[tuple, Future]:
    """Call ``run_case`` for each case and return the completed futures, keyed by case.

    Cases run concurrently because a single small job underutilizes the available cores.
    """
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(run_case, *case) for case in cases}


def get_selected_cases(request, test: Callable, *param_names: str) -> list[tuple]:
    """Return the named parameters' values for each case of ``test`` selected in this session."""
    items = [item for item in request.session.items if item.function is test]
    return [tuple(item.callspec.params[name] for name in param_names) for item in items]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def cell_at(x: int, y: int) -> str:
    """Encode grid column ``x`` and row ``y`` as a six-character geohash."""
    bits = "".join(a + b for a, b in zip(f"{x:015b}", f"{y:015b}"))
    return "".join(
        GEOHASH_ALPHABET[int(bits[start : start + 5], 2)] for start in range(0, 30, 5)
    )


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    non_float_indices = [
        i for i, column in enumerate(columns) if not pa.types.is_floating(column.type)
    ]

    def sort_key(row: tuple) -> tuple:
        rounded = [
            f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
        ]
        return [repr(row[i]) for i in non_float_indices], rounded, repr(row)

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats must agree to nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
