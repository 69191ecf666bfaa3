"""Rule-based forecasts and factor attribution for what-if requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.demand import band, factor_weights, rule_demand
from demandgrid.operators.copies import deduplicate_by_key


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Retries are exact duplicates, so any row can be kept."""
    return deduplicate_by_key(requests, "request_id")


def with_rule_based_forecast(requests: DataFrame) -> DataFrame:
    """Add rule-based ``demand`` and ``band``, flagged as a fallback with a null ``model_name``."""
    return requests.withColumn("demand", rule_demand()).withColumns(
        {
            "band": band(F.col("demand")),
            "model_name": F.lit(None).cast("string"),
            "is_fallback": F.lit(True),
        }
    )


def factor_shares(requests: DataFrame) -> DataFrame:
    """Return each factor's share of the total fixed weight, as four rows per request."""
    weights = factor_weights()
    weights_df = requests.withColumns(weights).select("request_id", *weights)
    total = sum(F.col(name) for name in weights)
    shares = deduplicate_requests(weights_df).withColumns(
        {name: F.col(name) / total for name in weights}
    )
    return shares.unpivot("request_id", list(weights), "factor", "factor_share")
