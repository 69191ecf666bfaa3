"""DuckDB reference queries for the evaluation jobs."""

from demandgrid.plans.common_sql import (
    ERROR_METRICS,
    HOUR,
    MEAN_DEMAND,
    FORECASTS_WITH_ACTUALS,
    TRAINING,
    band,
    cell_rows,
    union_all,
    with_rule_demand,
)
from demandgrid.plans.preparation_sql import TARGET_ENCODING_FIT

_SEGMENTS = {
    "hour": f"{HOUR}::VARCHAR",
    "road_type": "CASE WHEN road_type IN ('Residential', 'Street', 'Highway') THEN road_type END",
    "weather": "CASE WHEN weather IN ('Sunny', 'Rainy', 'Foggy', 'Snowy') THEN weather END",
}

FORECAST_SANITY_CHECK = """
SELECT runs.run_id, count(obs_id) AS n_rows,
       count(obs_id) FILTER (raw_forecast IS NULL OR isnan(raw_forecast)) AS n_missing,
       count(*) FILTER (NOT isnan(raw_forecast) AND raw_forecast NOT BETWEEN 0 AND 1) AS n_clipped,
       n_rows - count(DISTINCT obs_id) AS n_repeats,
       count(DISTINCT obs_id) FILTER (day_no IS NULL) AS n_unknown_ids,
       (SELECT count(DISTINCT obs_id) FROM observations WHERE day_no = 49)
           - count(DISTINCT obs_id) FILTER (day_no = 49) AS n_uncovered_ids,
       n_missing > 0 AS has_missing
FROM (SELECT run_id FROM forecast_runs UNION SELECT run_id FROM outside_forecasts) AS runs
LEFT JOIN outside_forecasts USING (run_id)
LEFT JOIN (SELECT DISTINCT obs_id, day_no FROM observations) USING (obs_id)
GROUP BY runs.run_id
"""

FORECAST_LEADERBOARD = f"""
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), run_id) = 1 AS selected
FROM (
    SELECT run_id, model_name, count(*) AS n_pairs, {ERROR_METRICS}
    FROM {FORECASTS_WITH_ACTUALS} LEFT JOIN forecast_runs USING (run_id) GROUP BY run_id, model_name
)
"""

FORECAST_ERROR_BY_SEGMENT = union_all(f"""
    SELECT run_id, '{dimension}' AS dimension, coalesce({label}, 'Unknown') AS label,
           count(*) AS n_pairs, sqrt(avg((forecast - demand) ** 2)) AS rmse,
           sum(greatest(demand - forecast, 0)) AS shortfall,
           sum(greatest(forecast - demand, 0)) AS excess
    FROM {FORECASTS_WITH_ACTUALS} GROUP BY ALL
    """ for dimension, label in _SEGMENTS.items())

FORECAST_WORST_CELLS = f"""
SELECT run_id, row_number() OVER worst::INTEGER AS rank_no, cell, n_pairs, squared_error,
       squared_error / nullif(sum(squared_error) OVER (PARTITION BY run_id), 0) AS error_share
FROM (
    SELECT run_id, cell, count(*) AS n_pairs, sum((forecast - demand) ** 2) AS squared_error
    FROM {cell_rows(FORECASTS_WITH_ACTUALS)} GROUP BY ALL
)
WINDOW worst AS (PARTITION BY run_id ORDER BY round(squared_error, 9) DESC, cell)
QUALIFY rank_no <= 20
"""

BAND_CONFUSION = f"""
WITH bands (name) AS (VALUES ('low'), ('moderate'), ('high'))
SELECT run_id, a.name AS actual_band, f.name AS forecast_band,
       count(*) FILTER ({band("demand")} = a.name AND {band("forecast")} = f.name) AS n_pairs,
       n_pairs / nullif(count(*) FILTER ({band("demand")} = a.name), 0) AS share_of_actual
FROM {FORECASTS_WITH_ACTUALS}, bands AS a, bands AS f
GROUP BY run_id, a.name, f.name
"""

_BASELINE_ERRORS = union_all(f"""
    SELECT '{baseline}' AS baseline, count(*) AS n_rows, {ERROR_METRICS}
    FROM (SELECT demand, {baseline}::DOUBLE AS forecast FROM forecasts)
    """ for baseline in ("training_mean", "geohash_encoding", "previous_day", "rule"))

BASELINE_METRICS = f"""
WITH forecasts AS (
    SELECT demand, rule, {MEAN_DEMAND} AS training_mean,
           coalesce(geohash_encoded, {MEAN_DEMAND}) AS geohash_encoding,
           coalesce(earlier, geohash_encoded, {MEAN_DEMAND}) AS previous_day
    FROM {with_rule_demand("observations")}
    LEFT JOIN ({TARGET_ENCODING_FIT}) USING (geohash)
    LEFT JOIN (SELECT geohash, time_of_day, avg(demand) AS earlier FROM {TRAINING} GROUP BY ALL)
        USING (geohash, time_of_day)
    WHERE day_no = 49
)
{_BASELINE_ERRORS}
"""

CURRENT_FORECAST_UPSERT = """
SELECT obs_id, run_id, model_name, least(greatest(raw_forecast, 0), 1) AS forecast
FROM outside_forecasts JOIN forecast_runs USING (run_id)
WHERE NOT isnan(raw_forecast)
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY trained_at DESC, run_id DESC) = 1
"""
