"""Demand clipping and banding, and the rule-based fallback used when no model is available."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandgrid.functions.clock import extract_hour, is_rush_hour
from demandgrid.functions.values import indicator
from demandgrid.settings import (
    DEFAULT_HOUR,
    HIGH_DEMAND_THRESHOLD,
    MODERATE_DEMAND_THRESHOLD,
)

BANDS = ("low", "moderate", "high")

# Demand contributions, in integer thousandths so that sums are exact at band thresholds.
_RULE_BASE = 30
_RULE_PER_LANE = 15
_RULE_BONUS = {
    "highway": 50,
    "street": 20,
    "bad_weather": 30,
    "rush": 80,
    "landmark": 20,
}

# Factor -> (condition name, weight when the condition holds, default weight).
_FACTOR_WEIGHTS = {
    "Time of Day": ("rush", 0.35, 0.15),
    "Lanes/Road Type": ("highway", 0.25, 0.15),
    "Geohash Hub Average": (None, 0.40, 0.40),
    "Inclement Weather": ("bad_weather", 0.10, 0.02),
}


def clip(forecast: Column) -> Column:
    """Clip a forecast to the demand range [0, 1]. The forecast must not be null or NaN."""
    return F.least(F.greatest(forecast, F.lit(0.0)), F.lit(1.0))


def band(demand: Column) -> Column:
    """Return the band label for a demand value."""
    low, moderate, high = BANDS
    below_high = F.when(demand < MODERATE_DEMAND_THRESHOLD, low).when(
        demand < HIGH_DEMAND_THRESHOLD, moderate
    )
    return below_high.otherwise(high)


def _rule_conditions() -> dict[str, Column]:
    return {
        "highway": F.col("road_type") == "Highway",
        "street": F.col("road_type") == "Street",
        "bad_weather": F.col("weather").isin("Rainy", "Foggy"),
        "rush": is_rush_hour(extract_hour("time_of_day", DEFAULT_HOUR)),
        "landmark": F.col("landmarks") == "Yes",
    }


def rule_demand() -> Column:
    """Compute the rule-based demand estimate from the input columns."""
    conditions = _rule_conditions()
    thousandths = _RULE_BASE + _RULE_PER_LANE * F.zeroifnull("lanes").cast("long")
    for condition, bonus in _RULE_BONUS.items():
        thousandths += bonus * indicator(conditions[condition])
    return clip(thousandths / 1000)


def factor_weights() -> dict[str, Column]:
    """Return each factor's fixed relative weight, selected by the input columns."""
    conditions = _rule_conditions()
    return {
        factor: (
            F.when(conditions[condition], weight).otherwise(default)
            if condition
            else F.lit(default)
        )
        for factor, (condition, weight, default) in _FACTOR_WEIGHTS.items()
    }
