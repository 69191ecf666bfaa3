"""Table schemas and model feature names."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_INPUT_TYPES = {
    "geohash": StringType(),
    "day_no": IntegerType(),
    "time_of_day": StringType(),
    "road_type": StringType(),
    "lanes": IntegerType(),
    "large_vehicles": StringType(),
    "landmarks": StringType(),
    "temperature": DoubleType(),
    "weather": StringType(),
}
_CSV_LINES_SCHEMA = _table(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

# Columns available at prediction time, before the demand label is known.
INPUT_COLUMNS = tuple(_INPUT_TYPES)

# Within each table, rows with the same ID are exact duplicates.
TABLE_SCHEMAS = {
    "observations": _table(obs_id=LongType(), **_INPUT_TYPES, demand=DoubleType()),
    "scoring_rows": _table(row_id=LongType(), **_INPUT_TYPES),
    "scenario_requests": _table(
        request_id=LongType(), requested_at=TimestampType(), **_INPUT_TYPES
    ),
    "labelled_csv_lines": _CSV_LINES_SCHEMA,
    "scoring_csv_lines": _CSV_LINES_SCHEMA,
    "forecast_runs": _table(
        run_id=LongType(),
        model_name=StringType(),
        trained_at=TimestampType(),
        fast_mode=BooleanType(),
    ),
    "outside_forecasts": _table(
        obs_id=LongType(), run_id=LongType(), raw_forecast=DoubleType()
    ),
}

# Maps each table column to its header name in the source CSV files.
CSV_COLUMN_NAMES = {
    "obs_id": "Index",
    "row_id": "Index",
    "geohash": "geohash",
    "day_no": "day",
    "time_of_day": "timestamp",
    "road_type": "RoadType",
    "lanes": "NumberofLanes",
    "large_vehicles": "LargeVehicles",
    "landmarks": "Landmarks",
    "temperature": "Temperature",
    "weather": "Weather",
    "demand": "demand",
}

# Feature columns, in the order the models expect.
FEATURE_COLUMNS = (
    "day_no",
    "lanes",
    "temperature",
    "hour",
    "minute",
    "time_of_day_fraction",
    "sin_time",
    "cos_time",
    "is_rush_hour",
    "day_of_week",
    "is_weekend",
    "latitude",
    "longitude",
    "large_vehicles_encoded",
    "landmarks_encoded",
    "road_type_encoded",
    "weather_encoded",
    "geohash_encoded",
    "traffic_intensity",
    "temp_deviation",
)
