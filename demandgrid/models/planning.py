"""Full-day forecasts and walk-forward backtesting with daily retraining."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.clock import QUARTER_HOURS
from demandgrid.functions.demand import band, clip
from demandgrid.models.examples import cached_examples, to_examples
from demandgrid.models.grids import BOOST_DEPTHWISE, LINEAR, DEFAULT_CONFIGS
from demandgrid.models.package import ModelPackage
from demandgrid.models.search import fit_model
from demandgrid.operators.features import fit_features
from demandgrid.operators.grid import cell_rows
from demandgrid.schema import FEATURE_COLUMNS
from demandgrid.session import run_concurrently
from demandgrid.sources.tables import create_local_dataframe

_ROAD_INPUTS = ("road_type", "lanes", "large_vehicles", "landmarks")

_BACKTEST_FAMILIES = (LINEAR, BOOST_DEPTHWISE)
_BACKTEST_SCHEMA = (
    "test_day int, family string, train_rows bigint, test_rows bigint, baseline_rmse double,"
    " rmse double, mae double"
)


def most_frequent_road_inputs(readings: DataFrame) -> DataFrame:
    """Return the mode of each road input per cell: the smallest on a tie, null if all are null.

    Counts are aggregated first, so no task holds all the values of a high-volume cell.
    """

    def mode_expr(name: str) -> Column:
        candidate = F.when(F.isnotnull(name), F.struct(-F.col("count"), name))
        return F.min(candidate)[name].alias(name)

    grouping_sets = [["cell", name] for name in _ROAD_INPUTS]
    counts = (
        cell_rows(readings).groupingSets(grouping_sets, "cell", *_ROAD_INPUTS).count()
    )
    return counts.groupBy("cell").agg(*map(mode_expr, _ROAD_INPUTS))


def forecast_day(
    package: ModelPackage,
    readings: DataFrame,
    day: int,
    temperature: float,
    weather: str,
) -> DataFrame:
    """Forecast every quarter hour of ``day`` for every cell that has readings."""
    scenario = {"day_no": day, "temperature": temperature, "weather": weather}
    slots = F.posexplode(F.split(F.lit(" ".join(QUARTER_HOURS)), " ")).alias(
        "slot", "time_of_day"
    )
    # Each cell explodes into 96 rows, which Spark does not account for when sizing partitions.
    n_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scoring_df = (
        most_frequent_road_inputs(readings)
        .repartition(n_partitions, "cell")
        .select("*", F.col("cell").alias("geohash"), slots)
        .withColumns({name: F.lit(value) for name, value in scenario.items()})
    )
    return package.score(scoring_df).select(
        "cell",
        "day_no",
        "slot",
        *_ROAD_INPUTS,
        "forecast",
        band(F.col("forecast")).alias("band")
    )


def _backtest_day(readings: DataFrame, day: int, train_rows: int) -> list[tuple]:
    training = readings.filter(F.col("day_no") < day)
    statistics = fit_features(training)
    scored = to_examples(statistics, readings.filter(F.col("day_no") == day))
    with cached_examples(statistics, training) as examples:
        for family in _BACKTEST_FAMILIES:
            model = fit_model(examples, DEFAULT_CONFIGS[family])
            scored = model.with_forecast(
                scored, list(map(F.col, FEATURE_COLUMNS)), family
            )

    def metrics_expr(forecast: Column) -> Column:
        error = forecast - F.col("demand")
        return F.array(F.sqrt(F.avg(error**2)), F.avg(F.abs(error)))

    forecasts = [
        F.lit(statistics.mean_demand),
        *(clip(F.col(name)) for name in _BACKTEST_FAMILIES),
    ]
    test_rows, (baseline, _), *metrics = scored.agg(
        F.count("*"), *map(metrics_expr, forecasts)
    ).first()
    counts = (train_rows, test_rows)
    return [
        (day, family, *counts, baseline, *errors)
        for family, errors in zip(_BACKTEST_FAMILIES, metrics)
    ]


def backtest(readings: DataFrame) -> DataFrame:
    """Evaluate each day after the first using models trained only on the preceding days.

    Feature statistics and models are refitted for every day, with several days run concurrently.
    """
    spark = readings.sparkSession
    tasks = []
    train_rows = 0
    for day, n_rows in sorted(readings.groupBy("day_no").count().collect()):
        if train_rows:
            tasks.append(partial(_backtest_day, readings, day, train_rows))
        train_rows += n_rows
    results = [row for rows in run_concurrently(spark, tasks) for row in rows]
    return create_local_dataframe(spark, results, _BACKTEST_SCHEMA)
