"""DuckDB reference queries that compute each streaming job's final result in a single batch."""

from demandgrid.plans.common_sql import (
    HOUR,
    IS_VALID_GEOHASH,
    FORECASTS_WITH_ACTUALS,
    band,
    filter_valid_cell_and_time,
)
from demandgrid.plans.forecasting_sql import REQUESTS_WITH_RULE_DEMAND
from demandgrid.plans.ingest_sql import LABELLED_LINES

STREAM_CSV_INGEST = f"""
SELECT file_id, header_ok, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (is_record AND NOT accepted) AS n_rejected,
       count(*) FILTER (NOT is_record AND NOT is_header) AS n_empty,
       coalesce(sum(demand) FILTER (accepted), 0) AS demand_sum
FROM {LABELLED_LINES} GROUP BY file_id, header_ok
"""

STREAM_OBSERVATION_STORE = "SELECT DISTINCT * FROM observations"

STREAM_HOURLY_DEMAND = f"""
SELECT day_no, {HOUR} AS hour, count(*) AS n_rows, avg(demand) AS mean_demand,
       max(demand) AS max_demand
FROM observations WHERE hour IS NOT NULL GROUP BY ALL
"""

STREAM_TARGET_ENCODING = """
SELECT *, (demand_sum + 10 * global_mean) / (n_rows + 10) AS geohash_encoded
FROM (
    SELECT geohash, count(*) AS n_rows, sum(demand) AS demand_sum,
           (SELECT avg(demand) FROM observations) AS global_mean
    FROM observations WHERE geohash IS NOT NULL GROUP BY geohash
)
"""

STREAM_LATEST_CELL_DEMAND = f"""
SELECT cell, obs_id, day_no, hour, minute, demand, {band("demand")} AS band
FROM {filter_valid_cell_and_time("observations")}
WINDOW latest AS (PARTITION BY cell ORDER BY day_no DESC, hour DESC, minute DESC, obs_id DESC)
QUALIFY row_number() OVER latest = 1
"""

STREAM_REQUEST_WINDOWS = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(requested_at))) AS window_start,
       count(*) AS n_requests, count(*) FILTER (NOT {IS_VALID_GEOHASH}) AS n_invalid_geohash,
       avg(rule) AS mean_demand,
       count(*) FILTER ({band("rule")} = 'low') AS n_low,
       count(*) FILTER ({band("rule")} = 'moderate') AS n_moderate,
       count(*) FILTER ({band("rule")} = 'high') AS n_high
FROM {REQUESTS_WITH_RULE_DEMAND} GROUP BY 1
"""

STREAM_FORECAST_ERROR = f"""
SELECT run_id, count(*) AS n_pairs, sqrt(avg((forecast - demand) ** 2)) AS rmse,
       avg(abs(forecast - demand)) AS mae, avg(forecast - demand) AS bias
FROM {FORECASTS_WITH_ACTUALS} GROUP BY run_id
"""
