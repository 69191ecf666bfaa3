"""DuckDB reference queries for the rule-based forecasting jobs."""

from demandgrid.plans.common_sql import IS_RUSH_HOUR, band, with_rule_demand

REQUESTS_WITH_RULE_DEMAND = with_rule_demand(
    "(SELECT DISTINCT * FROM scenario_requests)"
)

SCENARIO_RULE_FORECAST = f"""
SELECT request_id, rule::DOUBLE AS demand, {band("rule")} AS band, true AS is_fallback
FROM {REQUESTS_WITH_RULE_DEMAND}
"""

FACTOR_SHARES = f"""
SELECT request_id, factor, weight / sum(weight) OVER (PARTITION BY request_id) AS factor_share
FROM (
    SELECT request_id,
           unnest(['Time of Day', 'Lanes/Road Type', 'Geohash Hub Average', 'Inclement Weather'])
               AS factor,
           unnest([
               CASE WHEN {IS_RUSH_HOUR} THEN 0.35 ELSE 0.15 END,
               CASE WHEN road_type = 'Highway' THEN 0.25 ELSE 0.15 END,
               0.40,
               CASE WHEN weather IN ('Rainy', 'Foggy') THEN 0.10 ELSE 0.02 END
           ])::DOUBLE AS weight
    FROM {REQUESTS_WITH_RULE_DEMAND}
)
"""
