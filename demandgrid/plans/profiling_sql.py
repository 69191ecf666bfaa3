"""DuckDB reference queries for the profiling jobs with exact results."""

from demandgrid.plans.common_sql import TRAINING, union_all, replace_nan_temperature
from demandgrid.schema import INPUT_COLUMNS, TABLE_SCHEMAS

_TABLES = ("observations", "scoring_rows")
_QUARTER_HOURS = tuple(
    f"{hour}:{minute}" for hour in range(24) for minute in range(0, 60, 15)
)
_DOMAIN_CONSTRAINTS = {
    "geohash": "regexp_full_match(geohash, '[0-9b-hjkmnp-z]{6}')",
    "time_of_day": f"time_of_day IN {_QUARTER_HOURS}",
    "road_type": "road_type IN ('Residential', 'Street', 'Highway')",
    "lanes": "lanes BETWEEN 1 AND 5",
    "large_vehicles": "large_vehicles IN ('Allowed', 'Not Allowed')",
    "landmarks": "landmarks IN ('Yes', 'No')",
    "temperature": "temperature BETWEEN -10 AND 50",
    "weather": "weather IN ('Sunny', 'Rainy', 'Foggy', 'Snowy')",
}

COLUMN_PROFILES = union_all(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_missing,
           100 * n_missing / nullif(n_rows, 0) AS missing_pct,
           count(DISTINCT {column}) AS n_distinct
    FROM {replace_nan_temperature(table)}
    """ for table in _TABLES for column in TABLE_SCHEMAS[table].names)

_TABLE_SIZES = union_all(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, {len(TABLE_SCHEMAS[table])} AS n_columns,
           n_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM {replace_nan_temperature(table)}))
               AS duplicate_rows,
           count(DISTINCT geohash) AS n_geohashes
    FROM {table}
    """ for table in _TABLES)

DATASET_OVERVIEW = f"""
WITH sizes AS ({_TABLE_SIZES})
SELECT * FROM sizes
UNION ALL
SELECT 'both', sum(n_rows)::BIGINT, NULL, sum(duplicate_rows)::BIGINT, (
    SELECT count(geohash)
    FROM (SELECT geohash FROM observations UNION SELECT geohash FROM scoring_rows)
)
FROM sizes
"""

FIRST_READINGS = "SELECT * FROM observations ORDER BY obs_id LIMIT 3"

MISSING_SUMMARY = (
    f"SELECT * EXCLUDE (n_distinct) FROM ({COLUMN_PROFILES}) WHERE n_missing > 0"
)

DESCRIBE_NUMERIC = union_all(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(v) AS n_values,
           avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median_value,
           quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM (SELECT {field.name}::DOUBLE AS v FROM {replace_nan_temperature(table)})
    """
    for table in _TABLES
    for field in TABLE_SCHEMAS[table]
    if field.dataType.simpleString() != "string"
)

DUPLICATE_READINGS = f"""
SELECT min(obs_id) AS first_obs_id, max(obs_id) AS last_obs_id, geohash, day_no, time_of_day,
       count(*) AS n_rows, count(DISTINCT obs_id) AS n_ids
FROM {replace_nan_temperature("observations")}
GROUP BY {", ".join(INPUT_COLUMNS)}, demand
HAVING count(*) > 1
"""

DOMAIN_VIOLATIONS = union_all(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) - count({column}) AS n_missing,
           count(*) FILTER ({constraint}) AS n_valid,
           count(*) FILTER (NOT ({constraint})) AS n_invalid,
           min({TABLE_SCHEMAS[table].names[0]}) FILTER (NOT ({constraint})) AS first_invalid_id
    FROM {replace_nan_temperature(table)}
    """ for table in _TABLES for column, constraint in _DOMAIN_CONSTRAINTS.items())

SCORING_DRIFT = union_all(f"""
    SELECT '{column}' AS column_name,
           sum(abs(earlier / nullif((SELECT count(*) FROM {TRAINING}), 0)
                   - later / nullif((SELECT count(*) FROM scoring_rows), 0))) / 2 AS distance,
           count(v) FILTER (earlier = 0) AS new_values,
           coalesce(sum(later) FILTER (earlier = 0 AND v IS NOT NULL), 0)::BIGINT AS new_rows
    FROM (
        SELECT v, sum(1 - is_scoring) AS earlier, sum(is_scoring) AS later
        FROM (
            SELECT {column} AS v, 0 AS is_scoring FROM {TRAINING}
            UNION ALL SELECT {column}, 1 FROM scoring_rows
        )
        GROUP BY v
    )
    """ for column in _DOMAIN_CONSTRAINTS if column != "temperature")
