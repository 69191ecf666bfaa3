"""DuckDB reference queries for the geospatial jobs with exact results."""

from demandgrid.plans.common_sql import (
    IS_RUSH_HOUR,
    IS_VALID_GEOHASH,
    TRAINING,
    cell_centroids,
    encode_geohash,
    cell_rows,
    geohash_centroids,
    filter_valid_cell_and_time,
)

_TIMED_OBSERVATIONS = filter_valid_cell_and_time("observations")
_COORDINATES_OR_DEFAULT = (
    "coalesce(latitude, 12.9716) AS latitude, coalesce(longitude, 77.5946) AS longitude"
)


def _cell_demand_stats(table: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT cell, count(*) AS n_rows, sum(demand) AS total, avg(demand) AS mean_demand
            FROM {cell_rows(table)} GROUP BY cell
        ) JOIN {cell_centroids(cell_rows(table))} USING (cell)
    )"""


GEOHASH_CELL_TABLE = f"""
WITH texts AS (
    SELECT geohash FROM observations UNION SELECT geohash FROM scoring_rows
    UNION SELECT geohash FROM scenario_requests
)
SELECT geohash, {IS_VALID_GEOHASH} AS is_valid, {_COORDINATES_OR_DEFAULT}
FROM texts LEFT JOIN {geohash_centroids("texts")} USING (geohash) WHERE geohash IS NOT NULL
"""

HOTSPOT_MAP = f"""
WITH highest AS (SELECT * FROM observations ORDER BY demand DESC, obs_id LIMIT 20)
SELECT row_number() OVER (ORDER BY demand DESC, obs_id)::INTEGER AS rank_no,
       obs_id, geohash, demand, {_COORDINATES_OR_DEFAULT}, 20 * demand + 5 AS radius,
       printf('Geohash: %s<br>Demand: %.4f', coalesce(geohash, 'nan'), demand) AS popup
FROM highest LEFT JOIN {geohash_centroids("highest")} USING (geohash)
"""

HEAT_POINTS = f"""
SELECT {_COORDINATES_OR_DEFAULT}, demand FROM observations LEFT JOIN {geohash_centroids("observations")} USING (geohash)
"""

DEMAND_POINTS = f"""
SELECT obs_id, latitude, longitude, demand
FROM observations LEFT JOIN {geohash_centroids("observations")} USING (geohash)
"""

HEAT_LAYER_BY_ZOOM = f"""
WITH boxed AS (
    SELECT left(lower(geohash), zoom) AS geohash, zoom, demand
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS zoom FROM observations WHERE {IS_VALID_GEOHASH})
    WHERE zoom <= length(geohash)
)
SELECT geohash AS box, zoom, latitude, longitude, count(*) AS n_rows, sum(demand) AS demand_sum,
       avg(demand) AS mean_demand, max(demand) AS max_demand
FROM boxed JOIN {geohash_centroids("boxed")} USING (geohash) GROUP BY ALL
"""

SMOOTHED_HEAT_GRID = f"""
SELECT {encode_geohash("to_x", "to_y")} AS cell, * EXCLUDE (to_x, to_y)
FROM (
    SELECT (x + step % 3 - 1 + 32768) % 32768 AS to_x, y + step // 3 - 1 AS to_y,
           coalesce(max(n_rows) FILTER (step = 4), 0) AS own_rows,
           count(*)::INTEGER AS block_cells, sum(n_rows)::BIGINT AS block_rows,
           sum(total) / sum(n_rows) AS smoothed_demand
    FROM (SELECT *, unnest(range(9)) AS step FROM {_cell_demand_stats("observations")})
    GROUP BY 1, 2
)
WHERE to_y BETWEEN 0 AND 32767
"""

HOURLY_HOTSPOT_CELLS = f"""
WITH means AS (
    SELECT hour, cell, count(*) AS n_rows, avg(demand) AS mean_demand FROM {_TIMED_OBSERVATIONS} GROUP BY ALL
)
SELECT hour, row_number() OVER busiest::INTEGER AS rank_no,
       cell, latitude, longitude, n_rows, mean_demand
FROM means JOIN {cell_centroids("means")} USING (cell)
WINDOW busiest AS (PARTITION BY hour ORDER BY round(mean_demand, 9) DESC, cell)
QUALIFY rank_no <= 20
"""

CELL_RUSH_PROFILE = f"""
SELECT * FROM (
    SELECT cell, count(*) AS n_rows,
           avg(demand) FILTER (hour BETWEEN 8 AND 11) AS morning_demand,
           avg(demand) FILTER (hour BETWEEN 17 AND 20) AS evening_demand,
           avg(demand) FILTER (NOT {IS_RUSH_HOUR}) AS off_peak_demand
    FROM {_TIMED_OBSERVATIONS} GROUP BY cell
) JOIN (
    SELECT cell, hour AS peak_hour, avg(demand) AS peak_demand FROM {_TIMED_OBSERVATIONS} GROUP BY cell, hour
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY round(avg(demand), 9) DESC, hour) = 1
) USING (cell)
"""

HIGH_DEMAND_EPISODES = f"""
WITH high AS (
    SELECT cell, day_no, slot, day_no::BIGINT * 96 + slot AS tick, avg(demand) AS mean_demand
    FROM {_TIMED_OBSERVATIONS} GROUP BY cell, day_no, slot HAVING round(avg(demand), 9) >= 0.15
), marked AS (
    SELECT *, tick - 1 IS DISTINCT FROM lag(tick) OVER (PARTITION BY cell ORDER BY tick) AS starts
    FROM high
)
SELECT cell, arg_min(day_no, tick) AS start_day, arg_min(slot, tick) AS start_slot,
       arg_max(day_no, tick) AS end_day, arg_max(slot, tick) AS end_slot,
       count(*)::INTEGER AS n_slots, max(mean_demand) AS peak_demand
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY cell ORDER BY tick) AS episode FROM marked)
GROUP BY cell, episode
"""

SLOT_COVERAGE = f"""
WITH days AS (
    SELECT cell, day_no, count(*) AS n_rows, [-1] || list_sort(list(DISTINCT slot)) || [96] AS posts
    FROM {_TIMED_OBSERVATIONS} GROUP BY ALL
), gaps AS (
    SELECT *, posts[i] + 1 AS first_slot, posts[i + 1] - posts[i] - 1 AS gap
    FROM (SELECT *, unnest(range(1, len(posts))) AS i FROM days)
)
SELECT cell, day_no, n_rows, (len(posts) - 2)::INTEGER AS slots_reported, gap AS longest_gap,
       CASE WHEN gap > 0 THEN first_slot END AS gap_start
FROM gaps QUALIFY row_number() OVER (PARTITION BY cell, day_no ORDER BY gap DESC, first_slot) = 1
"""

HOTSPOT_ZONES = f"""
WITH RECURSIVE hot AS MATERIALIZED (
    SELECT * FROM {_cell_demand_stats("observations")} WHERE round(mean_demand, 9) >= 0.15
), touching AS MATERIALIZED (
    SELECT a.cell AS one, b.cell AS other
    FROM hot AS a JOIN hot AS b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 32767)
), reaches (cell, other) AS (
    SELECT cell, cell FROM hot
    UNION SELECT reaches.cell, touching.other FROM reaches JOIN touching ON reaches.other = one
)
SELECT cell, mean_demand, zone_id, count(*) OVER whole AS zone_cells,
       sum(total) OVER whole / sum(n_rows) OVER whole AS zone_demand
FROM hot JOIN (SELECT cell, min(other) AS zone_id FROM reaches GROUP BY cell) USING (cell)
WINDOW whole AS (PARTITION BY zone_id)
"""

UNSEEN_CELLS_NEAREST = f"""
WITH trained AS MATERIALIZED {_cell_demand_stats(TRAINING)}, unseen AS (
    SELECT * FROM {_cell_demand_stats("(SELECT *, 0 AS demand FROM scoring_rows)")}
    WHERE cell NOT IN (SELECT cell FROM trained)
)
SELECT u.cell, u.n_rows, t.cell AS nearest_cell,
       sqrt((u.latitude - t.latitude) ** 2 + (u.longitude - t.longitude) ** 2) AS distance_degrees,
       t.mean_demand AS nearest_demand
FROM unseen AS u LEFT JOIN trained AS t ON true
QUALIFY row_number() OVER (PARTITION BY u.cell ORDER BY distance_degrees, t.cell) = 1
"""

DEMAND_SURGES = f"""
WITH timed AS {filter_valid_cell_and_time("observations")},
usual AS (SELECT * FROM timed WHERE day_no = 48),
cells AS (SELECT cell, count(*) AS n, sum(demand) AS s FROM usual GROUP BY ALL),
hours AS (SELECT cell, hour, count(*) AS n, sum(demand) AS s FROM usual GROUP BY ALL),
slots AS (
    SELECT cell, day_no, hour, slot, count(*) AS n_rows, avg(demand) AS mean_demand
    FROM timed WHERE day_no > 48 GROUP BY ALL
),
overall AS (SELECT coalesce(avg(demand), 0.0939) AS g FROM usual)
SELECT cell, day_no, slot, n_rows, mean_demand, coalesce(hours.n, 0) AS usual_rows,
       (coalesce(hours.s, 0) + 10 * (coalesce(cells.s, 0) + 10 * g) / (coalesce(cells.n, 0) + 10))
           / (usual_rows + 10) AS usual_demand
FROM slots LEFT JOIN cells USING (cell) LEFT JOIN hours USING (cell, hour), overall
WHERE round(mean_demand, 9) >= greatest(0.15, round(2 * usual_demand, 9))
"""
