"""Tests for train/validation splits, cross-validation folds and sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from demandgrid.operators import splits
from demandgrid.operators.encoding import encode_out_of_fold
from demandgrid.plans import analytics, preparation
from demandgrid.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_dataframe,
    reading,
    write_data_dir,
)


def test_random_split_holds_out_20_percent_and_keeps_duplicates_together(spark):
    split_pdf = preparation.random_split(spark, get_data_dir("sf0.01")).toPandas()
    assert (
        len(split_pdf)
        == read_table(spark, get_data_dir("sf0.01"), "observations").count()
    )
    deduped = split_pdf.drop_duplicates().sort_values("obs_id")
    assert deduped.obs_id.is_unique
    half = len(deduped) // 2
    for subset in [
        deduped,
        deduped[:half],
        deduped[half:],
        *(day for _, day in deduped.groupby("day_no")),
    ]:
        n_validation = (subset.side == "validation").sum()
        assert abs(n_validation - 0.2 * len(subset)) <= 1.6 * math.sqrt(len(subset)) + 1


def test_missing_validation_day_logs_and_falls_back_to_random_split(
    spark, tmp_path, caplog
):
    data_dir = write_data_dir(
        tmp_path, observations=[reading(n, day_no=47 + n % 2) for n in range(99)]
    )
    split_df = preparation.temporal_split(spark, data_dir)
    assert "splitting at random" in caplog.text
    expected = preparation.random_split(spark, data_dir).withColumn(
        "split_method", F.lit("random")
    )
    assert_same_rows(split_df, expected)


@pytest.mark.parametrize("folds", [2, 3])
@pytest.mark.parametrize(
    "ids",
    [[], [4], [9, 4], [7] * 10, [1, 2, 2, 2, 2, 5, 5, 5, 9, 30], list(range(0, 33, 3))],
)
def test_folds_are_contiguous_and_balanced(spark, ids, folds):
    folds_df = splits.with_folds(
        make_dataframe(spark, map(reading, ids)).repartition(3), folds
    )
    fold_size, remainder = divmod(len(ids), folds)
    expected = [
        fold for fold in range(folds) for _ in range(fold_size + (fold < remainder))
    ]
    assert sorted(folds_df.select("obs_id", "fold").collect()) == list(
        zip(sorted(ids), expected)
    )


def test_out_of_fold_encoding_does_not_leak_labels(spark):
    def encode_first_fold(fold_demand):
        rows = [
            reading(n, fold_demand if n < 3 else n / 10, geohash="ab"[n % 2])
            for n in range(9)
        ]
        encoded_df = encode_out_of_fold(
            splits.with_folds(make_dataframe(spark, rows), 3)
        )
        return sorted(
            encoded_df.where("fold = 0").select("obs_id", "geohash_encoded").collect()
        )

    assert encode_first_fold(0.0) == encode_first_fold(0.987654321)


def test_fast_mode_samples_have_expected_size_and_are_representative(spark):
    data_dir = get_data_dir("sf0.01")
    table = read_table(spark, data_dir, "observations")
    sample = preparation.fast_mode_sample(spark, data_dir)
    assert sample.drop("side").exceptAll(table).count() == 0
    table = table.toPandas()
    sample = sample.toPandas()
    for split_name, day_no, size in (("train", 48, 10_000), ("validation", 49, 2_000)):
        sampled = sample[sample.side == split_name]
        population = table[table.day_no == day_no]
        assert len(sampled) == size and set(sampled.day_no) == {day_no}
        for col in ("obs_id", "demand"):
            assert (
                abs(sampled[col].mean() - population[col].mean())
                < 4 * population[col].std() / size**0.5
            )


def test_sample_returns_all_rows_when_table_is_smaller(spark, awkward_folder):
    df = read_table(spark, awkward_folder, "observations")
    expected = df.selectExpr(
        "obs_id", "nanvl(temperature, NULL) AS temperature", "demand"
    )
    assert_same_rows(
        analytics.temperature_scatter_sample(spark, awkward_folder), expected
    )


def test_duplicates_are_sampled_independently_regardless_of_partitioning(spark):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, -1, id DIV 3) AS obs_id")
    id_counts = Counter(
        row.obs_id for row in splits.sample_fixed_size(df, 3_000).collect()
    )
    assert id_counts.total() == 3_000
    assert abs(id_counts[-1] - 1_000) < 4 * math.sqrt(3_000 * 2 / 9)
    # Every ID except -1 has two rows. Both are sampled with probability 1/900, so expect about 33 pairs.
    assert 10 < list(id_counts.values()).count(2) < 60

    repartitioned_df = df.orderBy(F.desc("obs_id")).repartition(5)
    resampled_df = splits.sample_fixed_size(repartitioned_df, 3_000)
    assert Counter(row.obs_id for row in resampled_df.collect()) == id_counts
