"""DuckDB reference queries for the data preparation jobs with exact results."""

from demandgrid.plans.common_sql import (
    HOUR,
    IS_RUSH_HOUR,
    MEAN_DEMAND,
    MEDIAN_TEMPERATURE,
    MINUTE,
    TEMPERATURE,
    TRAINING,
    cell_centroids,
    geohash_centroids,
    filter_valid_cell_and_time,
    replace_nan_temperature,
)

_TRAINING_WITH_FOLDS = f"(SELECT *, (ntile(3) OVER (ORDER BY obs_id) - 1)::INTEGER AS fold FROM {TRAINING})"

# Only valid when both days have readings; the random split fallback has no SQL equivalent.
TEMPORAL_SPLIT = """
SELECT obs_id, day_no, CASE day_no WHEN 48 THEN 'train' ELSE 'validation' END AS side,
       'temporal' AS split_method
FROM observations WHERE day_no IN (48, 49)
"""

CV_FOLD_ASSIGNMENT = f"SELECT obs_id, fold FROM {_TRAINING_WITH_FOLDS}"

IMPUTATION_STATS = f"""
SELECT count(*) AS n_rows, {MEDIAN_TEMPERATURE} AS median_temperature,
       coalesce((SELECT road_type FROM {TRAINING} WHERE road_type IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Residential') AS mode_road_type,
       coalesce((SELECT weather FROM {TRAINING} WHERE weather IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Sunny') AS mode_weather,
       {MEAN_DEMAND} AS mean_demand
FROM {TRAINING}
"""

IMPUTE_MISSING = f"""
SELECT * REPLACE (
           coalesce(temperature, {MEDIAN_TEMPERATURE}) AS temperature,
           coalesce(road_type, 'Unknown') AS road_type, coalesce(weather, 'Unknown') AS weather
       ),
       (temperature IS NULL)::INTEGER + (road_type IS NULL)::INTEGER + (weather IS NULL)::INTEGER
           AS n_filled
FROM {replace_nan_temperature("scoring_rows")}
"""

TARGET_ENCODING_FIT = f"""
SELECT geohash, count(*) AS n_rows, avg(demand) AS mean_demand,
       (n_rows * mean_demand + 10 * {MEAN_DEMAND}) / (n_rows + 10) AS geohash_encoded,
       {MEAN_DEMAND} AS global_mean
FROM {TRAINING} WHERE geohash IS NOT NULL GROUP BY geohash
"""

OUT_OF_FOLD_ENCODING = f"""
WITH folded AS MATERIALIZED {_TRAINING_WITH_FOLDS}, others AS (
    SELECT *,
           (SELECT count(*) FROM folded WHERE fold <> own.fold AND geohash = own.geohash) AS n,
           (SELECT sum(demand) FROM folded WHERE fold <> own.fold AND geohash = own.geohash) AS s,
           (SELECT avg(demand) FROM folded WHERE fold <> own.fold) AS g
    FROM folded AS own
)
SELECT obs_id, geohash, fold, n AS other_rows,
       (coalesce(s, 0) + 10 * coalesce(g, 0.0939)) / (n + 10) AS geohash_encoded
FROM others
"""


def _features(table: str, id_column: str, label_column: str = "") -> str:
    return f"""
    SELECT {id_column}, day_no, lanes, filled AS temperature, hour, minute,
           hour + minute / 60 AS time_of_day_fraction,
           sin(2 * pi() * time_of_day_fraction / 24) AS sin_time,
           cos(2 * pi() * time_of_day_fraction / 24) AS cos_time,
           {IS_RUSH_HOUR}::INTEGER AS is_rush_hour,
           (day_no % 7 + 7) % 7 AS day_of_week, (day_of_week >= 5)::INTEGER AS is_weekend,
           coalesce(latitude, 12.9716) AS latitude, coalesce(longitude, 77.5946) AS longitude,
           CASE large_vehicles WHEN 'Allowed' THEN 1 ELSE 0 END AS large_vehicles_encoded,
           CASE landmarks WHEN 'Yes' THEN 1 ELSE 0 END AS landmarks_encoded,
           CASE road_type WHEN 'Residential' THEN 0 WHEN 'Street' THEN 1 WHEN 'Highway' THEN 2
                ELSE 3 END AS road_type_encoded,
           CASE weather WHEN 'Sunny' THEN 0 WHEN 'Foggy' THEN 1 WHEN 'Rainy' THEN 2
                WHEN 'Snowy' THEN 3 ELSE 4 END AS weather_encoded,
           coalesce(geohash_encoded, {MEAN_DEMAND}) AS geohash_encoded,
           lanes::BIGINT * (1 + large_vehicles_encoded) AS traffic_intensity,
           filled - 16.4 AS temp_deviation, {label_column}
    FROM (
        SELECT *, coalesce({TEMPERATURE}, {MEDIAN_TEMPERATURE}) AS filled,
               coalesce({HOUR}, 12) AS hour, coalesce({MINUTE}, 0) AS minute
        FROM {table}
    )
    LEFT JOIN {geohash_centroids(table)} USING (geohash)
    LEFT JOIN ({TARGET_ENCODING_FIT}) USING (geohash)
    """


FEATURE_MATRIX = _features("observations", "obs_id", "demand")

SCORING_FEATURES = _features("scoring_rows", "row_id")

DEMAND_HISTORY_FEATURES = f"""
WITH readings AS (
    SELECT 'observations' AS table_name, obs_id AS reading_id, geohash, day_no, time_of_day, demand
    FROM observations
    UNION ALL SELECT 'scoring_rows', row_id, geohash, day_no, time_of_day, NULL FROM scoring_rows
),
timed AS {filter_valid_cell_and_time("readings")},
placed AS MATERIALIZED (
    SELECT table_name, reading_id, x, y, 96 * day_no::BIGINT + slot AS t, demand
    FROM timed JOIN {cell_centroids("timed")} USING (cell)
),
asking AS (SELECT DISTINCT x, y, t FROM placed),
earlier AS (
    SELECT x, y, a.t, a.t - h.t AS age, demand, min(age) OVER (PARTITION BY x, y, a.t) AS least_age
    FROM asking a JOIN placed h USING (x, y) WHERE h.t < a.t AND table_name = 'observations'
),
own AS (
    SELECT x, y, t, avg(demand) FILTER (age = least_age) AS last_demand, min(age) AS last_age,
           avg(demand) FILTER (age <= 4) AS past_hour_demand,
           avg(demand) FILTER (age <= 96) AS past_day_demand,
           avg(demand) FILTER (age = 96) AS day_ago_demand
    FROM earlier GROUP BY ALL
),
around AS (
    SELECT a.x, a.y, a.t, avg(demand) AS neighbour_demand
    FROM asking a JOIN placed h ON h.t BETWEEN a.t - 4 AND a.t - 1
    WHERE abs(a.x - h.x) IN (0, 1, 32767) AND abs(a.y - h.y) <= 1 AND (a.x, a.y) <> (h.x, h.y)
    GROUP BY ALL
)
SELECT table_name, reading_id, own.* EXCLUDE (x, y, t), neighbour_demand
FROM (SELECT DISTINCT table_name, reading_id FROM readings)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (demand) FROM placed) USING (table_name, reading_id)
LEFT JOIN own USING (x, y, t) LEFT JOIN around USING (x, y, t)
"""
