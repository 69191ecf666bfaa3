"""DuckDB reference queries for the analytics jobs that have exact results."""

from demandgrid.plans.common_sql import (
    HOUR,
    IS_RUSH_HOUR,
    MINUTE,
    TEMPERATURE,
    filter_valid_cell_and_time,
    union_all,
)

_VARIABLES = (
    "lanes",
    "temperature",
    "hour",
    "minute",
    "time_of_day_fraction",
    "large_vehicles_encoded",
    "landmarks_encoded",
    "demand",
)

ANALYTICS_TABLES = union_all(f"""
    SELECT '{column}' AS dimension, coalesce({column}::VARCHAR, 'Unknown') AS label,
           {column} IS NULL AS was_null, count(*) AS n_rows, avg(demand) AS mean_demand
    FROM (SELECT *, {HOUR} AS hour FROM observations)
    WHERE {column} IS NOT NULL OR '{column}' IN ('road_type', 'weather')
    GROUP BY {column}
    """ for column in ("hour", "road_type", "lanes", "weather"))

TEMPERATURE_TREND = """
SELECT count(*) AS n_pairs,
       CASE WHEN count(DISTINCT temperature) > 1 THEN regr_slope(demand, temperature) END AS slope,
       CASE WHEN slope IS NOT NULL THEN regr_intercept(demand, temperature) END AS intercept,
       CASE WHEN slope IS NOT NULL AND count(DISTINCT demand) > 1
            THEN regr_r2(demand, temperature) END AS r2
FROM observations WHERE NOT isnan(temperature)
"""

_CORRELATIONS = union_all(f"""
    SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n_pairs,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b})
                THEN corr({a}, {b}) END AS correlation
    FROM numbers WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a in _VARIABLES for b in _VARIABLES)

CORRELATION_MATRIX = f"""
WITH numbers AS MATERIALIZED (
    SELECT lanes, {TEMPERATURE} AS temperature, {HOUR} AS hour, {MINUTE} AS minute,
           hour + minute / 60 AS time_of_day_fraction,
           coalesce(large_vehicles = 'Allowed', false)::INTEGER AS large_vehicles_encoded,
           coalesce(landmarks = 'Yes', false)::INTEGER AS landmarks_encoded, demand
    FROM observations
)
{_CORRELATIONS}
"""

WEATHER_UPLIFT = f"""
WITH means AS (
    SELECT cell, hour, weather, avg(demand) AS demand
    FROM {filter_valid_cell_and_time("observations")} GROUP BY ALL
)
SELECT bad.weather, {IS_RUSH_HOUR} AS is_rush_hour, count(*) AS n_matches,
       avg(bad.demand) AS weather_demand, avg(sunny.demand) AS sunny_demand,
       weather_demand / nullif(sunny_demand, 0) AS uplift
FROM means AS bad JOIN means AS sunny USING (cell, hour)
WHERE bad.weather IN ('Rainy', 'Foggy', 'Snowy') AND sunny.weather = 'Sunny'
GROUP BY 1, 2
"""

DEMAND_HISTOGRAMS = """
WITH scaled AS (
    SELECT 'plain' AS scale_name, demand AS x FROM observations
    UNION ALL SELECT 'log', ln(1 + demand) FROM observations
), axes AS (
    SELECT scale_name, (min(x) = max(x))::INTEGER / 2 AS margin,
           min(x) - margin AS lo, max(x) + margin AS hi
    FROM scaled GROUP BY scale_name
), counts AS (
    SELECT scale_name, least(floor((x - lo) / (hi - lo) * 50), 49) AS bin, count(*) AS n
    FROM scaled JOIN axes USING (scale_name) GROUP BY ALL
)
SELECT scale_name, bin::INTEGER AS bin_no, lo + bin * (hi - lo) / 50 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_high, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(50)) AS bin FROM axes) LEFT JOIN counts USING (scale_name, bin)
"""

DEMAND_BOX_STATS = """
WITH labelled AS (
    SELECT 'road_type' AS dimension, road_type AS label, demand FROM observations
    UNION ALL SELECT 'weather', weather, demand FROM observations
), boxes AS (
    SELECT dimension, label, quantile_cont(demand, 0.25) AS q1,
           quantile_cont(demand, 0.5) AS median_demand, quantile_cont(demand, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM labelled GROUP BY dimension, label
)
SELECT dimension, label, count(*) AS n_rows, q1, median_demand, q3,
       least(q1, min(demand) FILTER (demand >= lower_fence)) AS whisker_low,
       greatest(q3, max(demand) FILTER (demand <= upper_fence)) AS whisker_high,
       count(*) FILTER (demand < lower_fence OR demand > upper_fence) AS n_outliers
FROM labelled JOIN boxes USING (dimension, label)
GROUP BY dimension, label, q1, median_demand, q3
"""
