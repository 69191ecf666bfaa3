"""Tests for building training examples when the location table is too large to broadcast."""

from pyspark.sql import functions as F

from demandgrid.models import examples
from demandgrid.operators import skew
from demandgrid.operators.features import fit_features
from tests.support import assert_same_rows, make_dataframe, get_physical_plan, reading


def make_readings_df(spark):
    rows = [
        reading(
            i, i / 50, geohash=f"u33dc{i % 7}", time_of_day=f"{i % 24}:15", lanes=i % 4
        )
        for i in range(40)
    ]
    return make_dataframe(
        spark, [*rows, rows[0], reading(40, geohash=None, lanes=None)]
    )


def test_plans_partitioning_without_joining_locations(
    spark, without_broadcasts, monkeypatch
):
    readings_df = make_readings_df(spark)
    captured_plans = []
    feature_stats = fit_features(readings_df)
    expected_df = examples.repartition_evenly(
        examples.to_examples(feature_stats, readings_df)
    )

    def is_hot_spy(df, *args):
        captured_plans.append(get_physical_plan(df))
        return skew.is_hot(df, *args)

    monkeypatch.setattr(examples, "is_hot", is_hot_spy)
    with examples.cached_examples(feature_stats, readings_df) as actual_df:
        partition_id = F.spark_partition_id()
        assert_same_rows(
            actual_df.withColumn("task", partition_id),
            expected_df.withColumn("task", partition_id),
        )
    assert len(captured_plans) == 1 and "Join" not in captured_plans[0]


def test_uses_sort_merge_join_only_when_hash_table_is_too_large(
    spark, without_broadcasts, monkeypatch
):
    readings_df = make_readings_df(spark)
    feature_stats = fit_features(readings_df)
    hash_join_df = feature_stats.transform(readings_df)
    monkeypatch.setattr(skew, "_MOST_HASHED_BYTES", 1)
    merge_join_df = feature_stats.transform(readings_df)
    assert "ShuffledHashJoin" in get_physical_plan(
        hash_join_df
    ) and "SortMergeJoin" in get_physical_plan(merge_join_df)
    assert_same_rows(hash_join_df, merge_join_df)
