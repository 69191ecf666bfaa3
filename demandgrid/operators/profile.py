"""Exact table profiling: missing, distinct and duplicate counts, and summary statistics."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from demandgrid.functions.values import fingerprint, missing_to_null
from demandgrid.operators.quantiles import QUARTILES, compute_column_quantiles
from demandgrid.session import run_concurrently
from demandgrid.sources.storage import materialize
from demandgrid.sources.tables import create_local_dataframe


def union_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Union the profiles of several tables, labelling each with ``table_name``."""
    labelled_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in profiles.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def profile_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile the tables concurrently and union the results, labelled with ``table_name``."""
    spark = next(iter(tables.values())).sparkSession
    profiles = run_concurrently(
        spark, [partial(profile_fn, df) for df in tables.values()]
    )
    return union_profiles(dict(zip(tables, profiles)))


def aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Compute one row of aggregates per ``column_name`` in a single scan."""
    summaries = [
        F.struct(F.lit(name).alias("column_name"), *build_aggs(name))
        for name in columns
    ]
    return rows.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def _missing_pct() -> Column:
    return F.try_divide(100 * F.col("n_missing"), "n_rows")


def missing_counts(rows: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values in each column."""
    counts = aggregate_per_column(
        missing_to_null(rows),
        rows.columns,
        lambda name: [
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_missing"),
        ],
    )
    return counts.withColumn("missing_pct", _missing_pct())


def _count_column_values(rows: DataFrame) -> DataFrame:
    """Count rows per column and value in one shuffle. Both value columns are null if missing."""
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    value_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            (null_string if dtype == "double" else F.col(name).cast("string")).alias(
                "value_text"
            ),
            (F.col(name) if dtype == "double" else null_double).alias("value_number"),
        )
        for name, dtype in rows.dtypes
    ]
    return (
        missing_to_null(rows)
        .select(F.inline(F.array(*value_structs)))
        .groupBy("column_name", "value_text", "value_number")
        .agg(F.count("*").alias("n_rows"))
    )


def _has_value() -> Column:
    return F.isnotnull("value_text") | F.isnotnull("value_number")


def value_counts(rows: DataFrame) -> DataFrame:
    """Count each non-missing value per column, with doubles in ``value_number``, others as text."""
    return _count_column_values(rows).filter(_has_value())


def census(rows: DataFrame) -> DataFrame:
    """Return row, missing and distinct counts per column, breaking ``geohash`` down by value."""
    geohash = F.when(F.col("column_name") == "geohash", F.col("value_text")).alias(
        "geohash"
    )
    return materialize(
        _count_column_values(rows)
        .groupBy("column_name", geohash)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(~_has_value(), F.col("n_rows"))).alias("n_missing"),
            F.count_if(_has_value()).alias("n_distinct"),
        )
    )


def column_profile(rows: DataFrame, column_counts: DataFrame) -> DataFrame:
    """Return missing and exact distinct counts per column from the output of ``census``."""
    sums = [F.sum(name).alias(name) for name in ("n_rows", "n_missing", "n_distinct")]
    column_stats = column_counts.groupBy("column_name").agg(*sums)
    columns_df = create_local_dataframe(
        rows.sparkSession, zip(rows.columns), "column_name string"
    )
    return (
        columns_df.join(column_stats, "column_name", "left")
        .fillna(0)
        .withColumn("missing_pct", _missing_pct())
        .select("column_name", "n_rows", "n_missing", "missing_pct", "n_distinct")
    )


def repeat_counts(rows: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``duplicate_rows``, which excludes first occurrences.

    Only the ID (the first column) is shuffled, plus a fingerprint to distinguish rows sharing it.
    """
    counts = (
        missing_to_null(rows)
        .groupBy(rows.columns[0], fingerprint(*rows.columns))
        .count()
    )
    n_rows = F.zeroifnull(F.sum("count"))
    return counts.agg(
        n_rows.alias("n_rows"), (n_rows - F.count("*")).alias("duplicate_rows")
    )


def summarize_tables(
    tables: Mapping[str, DataFrame],
    column_counts: Mapping[str, DataFrame] | None = None,
    total_name: str = "both",
) -> DataFrame:
    """Count rows, columns, duplicates and distinct geohashes per table, and add a total row.

    Passing ``column_counts`` (each table's ``census`` output) avoids scanning the tables. Rows that
    share an ID (the first column) then count as duplicates without a full comparison.
    """

    def compute_table_counts(name: str) -> DataFrame:
        df = tables[name]
        if column_counts is None:
            counts = repeat_counts(df)
        else:
            id_counts = column_counts[name].filter(
                F.col("column_name") == df.columns[0]
            )
            n_rows, n_ids = (
                F.zeroifnull(F.sum(metric)) for metric in ("n_rows", "n_distinct")
            )
            counts = id_counts.agg(
                n_rows.alias("n_rows"), (n_rows - n_ids).alias("duplicate_rows")
            )
        return counts.withColumn("width", F.lit(len(df.columns)))

    table_label = F.coalesce("table_name", F.lit(total_name)).alias("table_name")
    sizes = (
        union_profiles({name: compute_table_counts(name) for name in tables})
        .rollup("table_name")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_rows", "width", "duplicate_rows")]
        )
    )
    geohash_presence = (
        profile_tables(
            column_counts or tables, lambda rows: rows.select("geohash").dropna()
        )
        .groupBy("geohash")
        .agg(*[F.bool_or(F.col("table_name") == name).alias(name) for name in tables])
        .withColumn(total_name, F.lit(True))
    )
    geohash_counts = aggregate_per_column(
        geohash_presence,
        [*tables, total_name],
        lambda name: [F.count_if(name).alias("n_geohashes")],
    )
    n_columns = F.when(F.isnotnull("table_name"), F.col("width").cast("int"))
    return sizes.select(
        table_label, "n_rows", n_columns.alias("n_columns"), "duplicate_rows"
    ).join(geohash_counts.withColumnRenamed("column_name", "table_name"), "table_name")


def describe(rows: DataFrame) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    numeric_df = missing_to_null(
        rows.select([F.col(name).cast("double") for name in numeric_cols])
    )
    quartiles = dict(zip(numeric_cols, compute_column_quantiles(numeric_df, QUARTILES)))

    def build_aggs(name: str) -> list[Column]:
        q1, median, q3 = (
            F.lit(quartile).cast("double") for quartile in quartiles[name]
        )
        return [
            F.count(name).alias("n_values"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("std_value"),
            F.min(name).alias("min_value"),
            q1.alias("q1"),
            median.alias("median_value"),
            q3.alias("q3"),
            F.max(name).alias("max_value"),
        ]

    return aggregate_per_column(numeric_df, numeric_cols, build_aggs)


def first_rows(rows: DataFrame, id_column: str, n: int) -> DataFrame:
    """Return a preview of the ``n`` rows with the lowest IDs, i.e. the earliest ingested."""
    # Any n IDs bound the lowest n. IDs follow ingestion order, so the scan skips nearly all files.
    max_id = max((row[0] for row in rows.select(id_column).take(n)), default=None)
    return rows.filter(F.col(id_column) <= max_id).orderBy(id_column).limit(n)
