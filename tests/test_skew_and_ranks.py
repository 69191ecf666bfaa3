"""Test lookup joins, row numbering and exact quantiles at sizes that hit large-data code paths."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandgrid.models.examples import repartition_evenly
from demandgrid.operators import quantiles, ranking, skew
from demandgrid.sources.tables import create_local_dataframe
from tests.support import get_physical_plan


@pytest.fixture
def crowded(spark):
    """Return a skewed 600,000-row DataFrame and a small lookup table.

    A third of the rows have the join key 'hot' and another third have a null key.
    """
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END")
    skewed_df = spark.range(600_000, numPartitions=8).select(
        "id", join_key.alias("key")
    )
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), ("7", 2), (None, 3)], "key string, found int"
    )
    return skewed_df, lookup_df


def test_lookup_join_broadcasts_small_table(crowded):
    assert "BroadcastHashJoin" in get_physical_plan(skew.lookup_join(*crowded, ["key"]))


def test_lookup_join_salts_hot_keys_for_large_table(crowded):
    joined_df = skew.lookup_join(*crowded, ["key"], table_bytes=2**40)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert dict(joined_df.groupBy("found").count().collect()) == {
        1: 200_000,
        2: 200,
        None: 399_800,
    }

    skewed_df, _ = crowded
    salted_df = skewed_df.select(
        "key", skew.salt(skew.is_hot(skewed_df, ["key"]), 8).alias("salt")
    ).distinct()
    salt_counts_df = salted_df.groupBy("key").count().where("count > 1")
    assert dict(salt_counts_df.collect()) == {"hot": 8, None: 8}


def test_table_size_estimate_includes_string_lengths(spark):
    df = create_local_dataframe(spark, [("x" * 100_000,), (None,)], "key string")
    assert 100_000 < skew.estimate_table_bytes(df) < 100_100
    assert skew.estimate_table_bytes(df.limit(0)) == 0


def test_repartition_evenly_is_balanced_and_independent_of_input_partitioning(spark):
    def get_partition_counts(df):
        by_partition = repartition_evenly(df).groupBy(F.spark_partition_id())
        return sorted(
            by_partition.agg(F.count("*"), F.count_if(F.col("obs_id") == -1)).collect()
        )

    df = spark.range(300_001, numPartitions=3).selectExpr(
        "IF(id <= 100000, -1, id) AS obs_id"
    )
    _, row_counts, duplicate_counts = zip(*get_partition_counts(df))
    assert (sum(row_counts), sum(duplicate_counts)) == (300_001, 100_001)
    assert max(row_counts) < 1.3 * np.mean(row_counts)
    assert get_partition_counts(df.repartition(5)) == get_partition_counts(df)


def test_row_numbers_are_contiguous_despite_gaps_in_order_column(spark):
    df = spark.range(200_000).selectExpr(
        "id % 2 AS file", "id * 7 - 300000 AS line", "id"
    )
    numbered_df = ranking.with_row_number(df, ["file"], "line", "position")
    assert numbered_df.where("position = id DIV 2").count() == 200_000


def test_input_order_index_is_contiguous_across_partitions(spark):
    df = spark.range(3_000, numPartitions=7).where("id % 3 = 0")
    assert (
        ranking.with_input_order_index(df, "position")
        .where("position * 3 = id")
        .count()
        == 1_000
    )


def make_sample_distributions():
    rng = np.random.default_rng(4)
    return {
        "smooth": rng.normal(size=120_001),
        "mostly_equal": np.where(rng.random(150_000) < 0.6, 0.25, rng.random(150_000)),
        "far_outliers": np.append(rng.random(100_000), [-1.7e308, 1e9, 1e100, 1.7e308]),
        "two_values": np.repeat([1.0, 2.0], 50_000),
        "neighbours": 1 + np.spacing(1.0) * rng.integers(3, size=70_000),
        "single": np.array([5.0]),
    }


@pytest.mark.parametrize("name", make_sample_distributions())
def test_median_is_exact(spark, name):
    values = make_sample_distributions()[name]
    df = spark.createDataFrame(pa.table({"x": [*values, np.nan, None]}))
    assert quantiles.median(df, "x") == np.median(values)


def test_grouped_quantiles_are_exact(spark):
    groups = make_sample_distributions()
    values_pdf = pd.concat(
        pd.DataFrame({"name": name, "value": values}) for name, values in groups.items()
    )
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "middle": 0.5,
        "p99": 0.99,
        "greatest": 1.0,
    }
    values_df = spark.createDataFrame(
        pa.Table.from_pandas(values_pdf, preserve_index=False)
    )
    rows = quantiles.compute_grouped_quantiles(
        values_df, ["name"], probabilities
    ).collect()
    actual = {row.name: row[1:] for row in rows}
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-14
        )


def test_rank_lookup_distinguishes_longs_that_are_equal_as_doubles(spark):
    values_df = spark.range(90_000).select(
        (F.lit(2**63 - 1) - F.col("id") % 300).alias("value")
    )
    [[result]] = quantiles.find_values_at_ranks(
        values_df, lambda n: F.array(F.lit(301))
    )
    assert (result.low, result.below, result.inside) == (2**63 - 299, 300, 300)
