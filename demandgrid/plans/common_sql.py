"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The reference queries compute each result as simply as possible, without the jobs' optimizations.
"""

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_INTEGER_PATTERN = rf"{_WHITESPACE_PATTERN}([+-]?[0-9]{{1,9}}){_WHITESPACE_PATTERN}"
_TIME_PATTERN = rf"^{_INTEGER_PATTERN}:{_INTEGER_PATTERN}(:|$)"
_GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

HOUR = f"TRY_CAST(regexp_extract(time_of_day, '{_TIME_PATTERN}', 1) AS INTEGER)"
MINUTE = f"TRY_CAST(regexp_extract(time_of_day, '{_TIME_PATTERN}', 2) AS INTEGER)"
IS_RUSH_HOUR = "(hour BETWEEN 8 AND 11 OR hour BETWEEN 17 AND 20)"
IS_VALID_GEOHASH = (
    f"coalesce(regexp_full_match(lower(geohash), '[{_GEOHASH_ALPHABET}]+'), false)"
)
TEMPERATURE = "CASE WHEN NOT isnan(temperature) THEN temperature END"
TRAINING = "(SELECT * FROM observations WHERE day_no = 48)"
MEDIAN_TEMPERATURE = f"(SELECT coalesce(median({TEMPERATURE}), 16.4) FROM {TRAINING})"
MEAN_DEMAND = f"(SELECT coalesce(avg(demand), 0.0939) FROM {TRAINING})"

FORECASTS_WITH_ACTUALS = """(
    SELECT run_id, least(greatest(raw_forecast, 0), 1) AS forecast, truth.*
    FROM (SELECT DISTINCT * FROM outside_forecasts WHERE NOT isnan(raw_forecast))
    JOIN (SELECT DISTINCT * FROM observations) AS truth USING (obs_id)
)"""

ERROR_METRICS = """
    sqrt(avg((forecast - demand) ** 2)) AS rmse,
    avg(abs(forecast - demand)) AS mae,
    CASE WHEN min(demand) = max(demand) THEN (sum((forecast - demand) ** 2) = 0)::DOUBLE
         ELSE 1 - avg((forecast - demand) ** 2) / var_pop(demand) END AS r2
"""


def band(demand: str) -> str:
    """Return SQL that buckets demand into the low, moderate or high band."""
    return f"""CASE WHEN {demand} < 0.05 THEN 'low'
                    WHEN {demand} < 0.15 THEN 'moderate' ELSE 'high' END"""


def cell_rows(table: str) -> str:
    """Return SQL that keeps rows with a valid six-character geohash and adds ``cell``."""
    return f"""(
        SELECT *, lower(geohash) AS cell FROM {table} WHERE {IS_VALID_GEOHASH} AND length(geohash) = 6
    )"""


def filter_valid_cell_and_time(table: str) -> str:
    """Return SQL that keeps rows with a valid cell and time of day."""
    return f"""(
        SELECT *, 4 * hour + minute // 15 AS slot
        FROM (SELECT *, {HOUR} AS hour, {MINUTE} AS minute FROM {cell_rows(table)})
        WHERE hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
    )"""


def geohash_centroids(table: str) -> str:
    """Return SQL that decodes each valid geohash to its centroid.

    Each bit shifts the centroid by a quarter of the remaining bounding box.
    """
    return f"""(
        SELECT geohash,
               sum(direction * 45 * 0.5 ** (bit // 2)) FILTER (bit % 2 = 1) AS latitude,
               sum(direction * 90 * 0.5 ** (bit // 2)) FILTER (bit % 2 = 0) AS longitude
        FROM (
            SELECT geohash, bit, strpos('{_GEOHASH_ALPHABET}', lower(geohash[bit // 5 + 1])) - 1 AS digit,
                   2 * ((digit >> (4 - bit % 5)) & 1) - 1 AS direction
            FROM (
                SELECT geohash, unnest(range(5 * length(geohash))) AS bit
                FROM (SELECT DISTINCT geohash FROM {table} WHERE {IS_VALID_GEOHASH})
            )
        )
        GROUP BY geohash
    )"""


def cell_centroids(table: str) -> str:
    """Return SQL for the centroid, grid column ``x`` and grid row ``y`` of each ``cell``."""
    return f"""(
        SELECT geohash AS cell, latitude, longitude,
               floor((longitude + 180) / 360 * 32768)::BIGINT AS x,
               floor((latitude + 90) / 180 * 32768)::BIGINT AS y
        FROM {geohash_centroids(f"(SELECT cell AS geohash FROM {table})")}
    )"""


def encode_geohash(x: str, y: str) -> str:
    """Return SQL that encodes grid coordinates as a six-character geohash."""
    code = f"list_sum([((({x} >> i) & 1) * 2 + (({y} >> i) & 1)) << (2 * i) FOR i IN range(15)])"
    digit = f"(({code} >> (25 - 5 * place)) & 31)::BIGINT"
    return f"array_to_string([substr('{_GEOHASH_ALPHABET}', {digit} + 1, 1) FOR place IN range(6)], '')"


def with_rule_demand(table: str) -> str:
    """Return SQL that adds ``rule``, the rule-based demand as an exact decimal."""
    return f"""(
        SELECT *, least(greatest(
            0.03 + CASE road_type WHEN 'Highway' THEN 0.05 WHEN 'Street' THEN 0.02 ELSE 0 END
            + 0.015 * coalesce(lanes, 0)
            + CASE WHEN weather IN ('Rainy', 'Foggy') THEN 0.03 ELSE 0 END
            + CASE WHEN {IS_RUSH_HOUR} THEN 0.08 ELSE 0 END
            + CASE WHEN landmarks = 'Yes' THEN 0.02 ELSE 0 END, 0), 1) AS rule
        FROM (SELECT *, coalesce({HOUR}, 12) AS hour FROM {table})
    )"""


def replace_nan_temperature(table: str) -> str:
    """Return SQL that replaces NaN temperatures with null."""
    return f"(SELECT * REPLACE ({TEMPERATURE} AS temperature) FROM {table})"


def union_all(queries) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
